"""Small test corpora. All texts are synthetic."""

import random
from itertools import product

from postpulse.llm.tables import SCHEMAS
from tests.support import make_df, records

WORDS = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeiou", "lmnrs", ["", "a", "en"])
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r\n ",
    "one",
    "Two words",
    "  padded   with\tspace \n",
    "line\r\nline\r\nline\n\nline\n",
    "It's 1,024.5°C — they'll say \"no\"!!! ###",
    "ÉCOLE école İstanbul ΟΔΟΣ Straße é ́x",
    "no break  space  \n\u0085 \x1c end　 ",
    "漢字とかなだけで空白のない文章。" * 3,
    "👩‍👩‍👧 family 🙂🙂 \U0010ffff \x00 nul",
    "before<|endoftext|>after <|endoftext|> <|startoftext|><|endoftext",
    "a" * 700,
    "ha " * 40,
]


def generate_text(seed, num_words):
    """Generate a text of ``num_words`` random words."""
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def replace_random_words(text, seed, num_replacements):
    """Replace randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark, texts, ids=None, sources=None, langs=None):
    """Build a documents DataFrame. Ids are sequential from 0 by default."""
    texts = list(texts)
    columns = (
        range(len(texts)) if ids is None else ids,
        texts,
        langs or ["en"] * len(texts),
        sources or ["site"] * len(texts),
        [None if text is None else len(text) for text in texts],
    )
    return make_df(spark, SCHEMAS["documents"], zip(*columns, strict=True))


def with_conflicting_columns(df, *names):
    """Add dummy columns with the given names, plus names that operators might use internally."""
    common_names = (
        "salt",
        "row_key",
        "count",
        "size",
        "place",
        "col",
        "a.b",
        "odd`name",
    )
    return df.selectExpr(
        "*",
        *(
            f"'junk' AS `{name.replace('`', '``')}`"
            for name in dict.fromkeys(common_names + names)
        ),
    )


def index_by_id(df, key="doc_id"):
    """Collect rows into a dict keyed by id, asserting that the ids are unique."""
    rows = records(df)
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
