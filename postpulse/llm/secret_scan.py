"""Secret scanning using only DataFrame functions.

High-recall regexes find candidates, and a random forest trained on labelled findings filters out
false positives: placeholders, checksums, identifiers and long words. The forest is compiled to one
SQL expression, so scoring needs neither a model object nor Python on the executors.

Candidates, including real secrets, remain in the shared working folder until the application ends.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.execution import evaluate_once
from postpulse.llm.expressions import let
from postpulse.llm.joins import row_key, join_on_row_key
from postpulse.operators.sampling import draw_samples
from postpulse.sources.folders import materialize

DICTIONARY_RARITY = 1_000_000
MAX_EXAMPLES = 20_000
MIN_VOTE_FRACTION = 0.5
CONTEXT_CHARACTERS = 48

# Published credential formats of selected providers.
PROVIDER_PATTERNS = {
    "private_key": r"-----BEGIN ",
    "aws_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}$",
    "github_token": r"gh[oprsu]_[A-Za-z0-9]{30}|github_pat_",
    "slack_token": r"xox[abprs]-",
    "stripe_key": r"[rs]k_live_",
    "google_api_key": r"AIza[\w-]{35}$",
    "json_web_token": r"eyJ[\w-]+\.eyJ",
}

# Keywords in a candidate's context or path that make a real credential more or less likely.
_CREDENTIAL_WORDS = (
    "pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth|bearer"
)
_BENIGN_WORDS = r"(?<![a-z.@])(?:commit|checksum|digest|sha[0-9]+|md5|etag|uuid|revision|example|sample|dummy)"
_BENIGN_PATHS = r"test|fixture|mock|example|sample|docs?/|readme|\.lock$|\.sum$"
_CONFIG_PATHS = r"\.env|config|settings|credential|secret|deploy|\.pem$"

# Common placeholder words, included in the dictionary regardless of the corpus.
_PLACEHOLDER_WORDS = (
    "access api change changeme config default dummy environ example getenv here insert key none"
    " null password placeholder redacted replace sample secret settings string test todo token"
    " value your"
).split()

_ASSIGNMENT = rf"""(?i:{_CREDENTIAL_WORDS})\w{{0,32}}+["']?[ \t]{{0,8}}+[:=]>?[ \t]{{0,8}}+["']?"""
_URL_USER = r"://[^\s:/@]{1,64}+:"
_CANDIDATE = "|".join(
    [
        rf"""{_ASSIGNMENT}(?i:bearer |basic )?+[^\s"',;]{{6,}}+""",
        rf"{_URL_USER}[^\s/@]{{3,256}}+(?=@)",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\sA-Za-z0-9+/=]*+(?:-----END [A-Z ]++-----)?",
        r"(?<![\w+/-])(?:eyJ[\w-]++\.eyJ[\w-]++\.[\w-]*+|[\w+/-]{20,}+={0,2})",
    ]
)
_CANDIDATE_PREFIX = rf"^(?:{_ASSIGNMENT}(?i:bearer |basic )?+(?=.{{6}})|{_URL_USER})"
_WORD = "[A-Z]?[a-z]{2,}+|[A-Z]{3,}(?![a-z])"


@dataclass(frozen=True)
class SecretFilter:
    """A size-bounded word dictionary and a SQL expression for the forest's vote fraction."""

    dictionary: DataFrame
    votes_sql: str

    def judge(
        self, findings: DataFrame, min_vote_fraction: float = MIN_VOTE_FRACTION
    ) -> DataFrame:
        """Add ``votes`` and ``is_secret`` to distinct rows of ``value, before, after, path``."""
        featurized = with_features(findings, self.dictionary)
        scored = evaluate_once(featurized, votes=F.expr(self.votes_sql)).drop(
            "features"
        )
        return scored.withColumn("is_secret", F.col("votes") >= min_vote_fraction)


def build_dictionary(
    documents: DataFrame, rarity: int = DICTIONARY_RARITY
) -> DataFrame:
    """Build a dictionary of words that occur at least three times and once per ``rarity`` words.

    At most ``rarity`` words qualify regardless of corpus size, so the result is safe to broadcast.
    Placeholder words are always included.
    """
    words = F.explode_outer(F.regexp_extract_all("text", F.lit("[A-Za-z]{3,}+"), 0))
    counts = (
        documents.select(words.alias("word"))
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    recurring = materialize(counts.dropna().filter("count >= 3"), "word-counts")
    total = recurring.agg(F.sum("count")).first()[0] or 0
    frequent = recurring.filter(F.col("count") >= total / rarity).select("word")
    placeholders = documents.sparkSession.range(1).select(
        F.explode(F.lit(_PLACEHOLDER_WORDS))
    )
    return materialize(frequent.union(placeholders).distinct(), "dictionary")


def train_secret_filter(
    labelled: DataFrame,
    dictionary: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_trees: int = 25,
    max_depth: int = 8,
) -> SecretFilter:
    """Train the random forest on ``value, before, after, path, is_secret``.

    Findings with a null value or label are dropped. The rest are deduplicated and hash-sampled to
    at most ``max_examples`` rows. With no training data, every candidate is classified as a secret.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    valid = labelled.select(columns).dropna(subset=["value", "is_secret"]).distinct()
    keyed = materialize(
        valid.withColumn("key", F.xxhash64(*columns)), "labelled-findings"
    )
    sample = draw_samples(keyed, "key", [max_examples])[max_examples]
    # Use a single sorted partition so that training is deterministic across clusters.
    featurized = (
        with_features(sample, dictionary).repartition(1).sortWithinPartitions("key")
    )
    label = F.col("is_secret").cast("double").alias("label")
    examples = materialize(featurized.select("features.*", label), "findings")
    if examples.isEmpty():
        return SecretFilter(dictionary, "1D")

    feature_names = examples.columns[:-1]
    vectors = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        examples
    )
    forest = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=1).fit(
        vectors
    )
    tree_exprs = [
        _tree_to_sql(iter(t.toDebugString.splitlines()[1:]), feature_names)
        for t in forest.trees
    ]
    vote_sum_sql = (
        f"aggregate(array({', '.join(tree_exprs)}), 0D, (total, vote) -> total + vote)"
    )
    return SecretFilter(dictionary, f"{vote_sum_sql} / {num_trees}")


def scan_secrets(
    documents: DataFrame, secret_filter: SecretFilter, path_col: str = "source"
) -> DataFrame:
    """Return every candidate from ``find_candidates`` with ``votes`` and ``is_secret`` added."""
    return secret_filter.judge(find_candidates(documents, path_col))


def find_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Return ``row_key, doc_id, path, rule, start, value, before, after`` per candidate secret.

    ``start`` is a zero-based code point offset. Null or empty text yields no candidates, null ids
    and paths are preserved, and rows with the same id, path and text are deduplicated.
    """
    pattern = F.lit(_CANDIDATE)

    def extract_matches(gaps: Column) -> Column:
        def build_match_struct(match: Column, index: Column) -> Column:
            return F.struct(
                index.alias("place"),
                match.alias("match"),
                (F.length(gaps[index]) + F.length(match)).alias("advance"),
                F.right(gaps[index], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        return F.transform(F.regexp_extract_all("text", pattern, 0), build_match_struct)

    keyed = documents.select(
        row_key().alias("row_key"), F.col(path_col).alias("path"), "text"
    )
    match_structs = let(
        F.split("text", pattern),
        lambda gaps: F.when(F.size(gaps) > 1, extract_matches(gaps)),
    )
    matches = keyed.select("row_key", "path", F.inline_outer(match_structs)).dropna(
        subset="match"
    )

    end = F.sum("advance").over(Window.partitionBy("row_key", "path").orderBy("place"))
    prefix = F.regexp_extract("match", _CANDIDATE_PREFIX, 0)
    value = F.regexp_replace("match", _CANDIDATE_PREFIX, "")
    provider_rules = [
        F.when(value.rlike(f"^(?:{regex})"), name)
        for name, regex in PROVIDER_PATTERNS.items()
    ]
    generic_rule = F.when(prefix.startswith("://"), "url_password").when(
        prefix != "", "assignment"
    )
    return matches.distinct().select(
        "row_key",
        "row_key.doc_id",
        "path",
        F.coalesce(*provider_rules, generic_rule, F.lit("long_token")).alias("rule"),
        (end - F.length(value)).alias("start"),
        value.alias("value"),
        F.right(F.concat("before", prefix), F.lit(CONTEXT_CHARACTERS)).alias("before"),
        "after",
    )


def redact_secrets(
    documents: DataFrame, findings: DataFrame, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace findings classified as secrets with ``mask`` and add their count as ``n_secrets``."""
    span = F.struct("start", (F.col("start") + F.length("value")).alias("end"))
    secrets_by_row = findings.filter("is_secret").groupBy("row_key")
    spans_by_row = secrets_by_row.agg(
        F.sort_array(F.collect_set(span)).alias("n_secrets")
    )
    text, spans = F.col("text"), F.col("n_secrets")

    def extract_gap(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, index)["start"], F.length(text))
        return F.substr(text, start + 1, end - start)

    masked = F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap), mask
    )
    return join_on_row_key(documents, spans_by_row, "n_secrets").withColumns(
        {
            "text": F.when(spans.isNull(), text).otherwise(masked),
            "n_secrets": F.coalesce(F.array_size(spans), F.lit(0)),
        }
    )


def with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Deduplicate findings and add the classifier's inputs as a ``features`` struct."""
    value, before, after, path = (
        F.coalesce(F.col("finding")[name].cast("string"), F.lit(""))
        for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))
    char_classes = F.translate(
        value,
        ascii_lowercase + ascii_uppercase + digits,
        "a" * 26 + "A" * 26 + "0" * 10,
    )
    features = {
        "length": length,
        "class_transitions": F.regexp_count(char_classes, F.lit("a++|A++|0++|[^aA0]++"))
        / length,
        "vowel_transitions": F.regexp_count(value, F.lit("(?i)[a-z&&[^aeiou]][aeiou]"))
        / length,
        "repeat_transitions": F.regexp_count(value, F.lit(r"(.)(?=\1)")) / length,
        "digit_share": F.regexp_count(value, F.lit("[0-9]")) / length,
        "mark_share": F.regexp_count(value, F.lit("[^A-Za-z0-9]")) / length,
        "provider_shape": value.rlike(f"^(?:{'|'.join(PROVIDER_PATTERNS.values())})"),
        "dictionary_coverage": F.coalesce("covered", F.lit(0)) / length,
        "harmless_path": path.rlike(f"(?i){_BENIGN_PATHS}"),
        "settings_path": path.rlike(f"(?i){_CONFIG_PATHS}"),
        "is_assigned": before.rlike(
            rf"(?:{_ASSIGNMENT}|{_URL_USER}|(?i:bearer|basic) )\z"
        ),
        "credential_words": F.regexp_count(before, F.lit(f"(?i){_CREDENTIAL_WORDS}")),
        "harmless_words_before": F.regexp_count(before, F.lit(f"(?i){_BENIGN_WORDS}")),
        "harmless_words_after": F.regexp_count(after, F.lit(f"(?i){_BENIGN_WORDS}")),
    }
    feature_struct = F.struct(
        *(f.cast("double").alias(name) for name, f in features.items())
    )
    with_coverage = _with_dictionary_coverage(findings, dictionary)
    return evaluate_once(with_coverage, features=feature_struct).select(
        "finding.*", "features"
    )


def _with_dictionary_coverage(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """For each distinct ``finding``, count the characters of its value in dictionary words.

    The exploded rows carry only a join key, since a value can be a blob with thousands of words.
    """
    keyed = findings.select(F.struct("*").alias("finding")).distinct()
    keyed = materialize(
        keyed.withColumn("id", F.xxhash64(F.to_json("finding"))), "candidates"
    )
    words = F.explode(F.regexp_extract_all("finding.value", F.lit(_WORD), 0))
    coverage = (
        keyed.select("id", words.alias("piece"))
        .join(F.broadcast(dictionary), F.lower("piece") == F.col("word"))
        .groupBy("id")
        .agg(F.sum(F.length("word")).alias("covered"))
    )
    return keyed.join(coverage, "id", "left")


def _tree_to_sql(lines: Iterator[str], feature_names: list[str]) -> str:
    """Convert a tree's debug string to SQL. Each node is an If/Else split or a Predict leaf."""
    line = next(lines).strip()
    split = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)
    if split is None:
        return f"{float(line.removeprefix('Predict: '))}D"
    left = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right = _tree_to_sql(lines, feature_names)
    return (
        f"if(features.{feature_names[int(split[1])]} <= {split[2]}D, {left}, {right})"
    )
