"""Convert a training corpus from raw CSV lines into a table of examples."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.execution import evaluate_once
from postpulse.functions.text import normalize_text
from postpulse.learning.features import (
    NUM_FEATURES,
    build_hashing_stage,
    build_tokenizer_stage,
)
from postpulse.operators.examples import LABELLED_LAYOUT, CsvLayout, parse_examples
from postpulse.operators.sampling import draw_samples
from postpulse.operators.screening import accepted, rejected
from postpulse.sources.rejects import write_by_outcome

Cleaner = Callable[[Column], Column]

# Training runs one job per iteration, and overhead dominates tasks with fewer examples than this.
_MIN_EXAMPLES_PER_TASK = 15_000


@dataclass(frozen=True)
class Corpus:
    """Raw training CSV lines and the settings needed to parse them.

    All examples are used unless ``sample_size`` is set, in which case they are sampled uniformly.
    """

    lines: DataFrame
    stop_words: Sequence[str] = ()
    layout: CsvLayout = LABELLED_LAYOUT
    sample_size: int | None = None

    def sentences(self, cleaner: Cleaner = normalize_text) -> DataFrame:
        """Return examples with validation status, ``line_id``, ``label`` and clean ``sentence``."""
        examples_df = parse_examples(self.lines, self.layout)
        if self.sample_size is not None:
            (sample_df,) = draw_samples(
                accepted(examples_df), "line_id", [self.sample_size]
            ).values()
            examples_df = sample_df.unionByName(
                rejected(examples_df), allowMissingColumns=True
            )
        return evaluate_once(examples_df, sentence=cleaner(F.col("tweet"))).drop(
            "tweet"
        )

    def terms(self, cleaner: Cleaner = normalize_text) -> DataFrame:
        """Return examples with validation status, ``line_id``, ``label`` and ``terms``."""
        return (
            build_tokenizer_stage(self.stop_words)
            .transform(self.sentences(cleaner))
            .drop("sentence")
        )

    def features(self, num_features: int = NUM_FEATURES) -> DataFrame:
        """Return tokenized examples with ``terms`` replaced by hashed counts in ``features``."""
        return build_hashing_stage(num_features).transform(self.terms()).drop("terms")


def store_examples(
    examples_df: DataFrame, output_dir: str, allow_empty: bool = False
) -> DataFrame:
    """Write examples to a new directory, quarantine invalid lines there, and read back valid rows.

    Training and evaluation read from this table, so each text is parsed and cleaned only once.
    """
    result = write_by_outcome(examples_df, output_dir)
    if result.tally.accepted == 0 and not allow_empty:
        raise ValueError(
            f"there are no examples to learn from ({result.tally}, in {output_dir})"
        )
    num_partitions = math.ceil(result.tally.accepted / _MIN_EXAMPLES_PER_TASK)
    return result.accepted.coalesce(max(num_partitions, 1))
