"""DuckDB SQL equivalents of the queries in ``text``."""

from postpulse.queries.inputs_sql import (
    ARCHIVED_POSTS,
    WHITESPACE_CHARS,
    links_masked,
    mentions_masked,
    sentence,
    squeezed,
    words,
)

SENTENCES = f"SELECT post_id, {sentence('tweet')} AS sentence FROM scored_posts"

TAGGED_SENTENCES = rf"""
    WITH stripped AS (
        SELECT post_id, regexp_replace(tweet, '[!"$-/:-?\[-`{{-~\p{{Nd}}]', '', 'g') AS bare
        FROM scored_posts
    ),
    tagged AS (
        SELECT *, [CASE WHEN contains(token, '@') THEN '<SCREENNAME/>'
                        ELSE replace(token, '#', '<HASHTAG/> ') END
                   FOR token IN regexp_extract_all(bare, '[^{WHITESPACE_CHARS}]+')] AS tokens
        FROM stripped
    )
    SELECT post_id,
           CASE WHEN bare NOT NULL THEN trim(coalesce(array_to_string(tokens, ' '), ''), ' ')
           END AS sentence
    FROM tagged
"""

MASKED_MARKUP = f"""
    SELECT post_id,
           {links_masked("tweet")} AS links_masked,
           {mentions_masked("tweet")} AS mentions_masked,
           replace(tweet, '#', 'HASHTAG ') AS hashtags_marked
    FROM scored_posts
"""

STRIPPED_CHARACTERS = rf"""
    SELECT post_id,
           {squeezed("tweet")} AS squeezed,
           tweet.replace('&quot;', ' " ').replace('&amp;', ' & ')
                .replace('&gt;', ' > ').replace('&lt;', ' < ') AS decoded,
           regexp_replace(tweet, '[[:punct:]]', '', 'g') AS no_punctuation,
           regexp_replace(tweet, '\p{{Nd}}', '', 'g') AS no_digits
    FROM scored_posts
"""

SENTENCE_WORDS = f"""
    WITH split AS (
        SELECT line_id, {words("sentence")} AS words,
               (SELECT coalesce(list(word), []) FROM stop_words) AS ignored
        FROM {ARCHIVED_POSTS}
    )
    SELECT line_id, words, [w FOR w IN words IF NOT list_contains(ignored, w)] AS base_words
    FROM split
"""
