"""Parse training CSV lines into labelled examples."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.execution import evaluate_once
from postpulse.functions.csv_fields import is_broken, split_fields, unquote
from postpulse.operators.screening import is_rejected, validate_rows


@dataclass(frozen=True)
class CsvLayout:
    """Layout of a training CSV, with zero-based indices for the label and text fields."""

    label_field: int
    text_field: int
    labels: tuple[int, ...]
    has_header: bool


# The two-class corpus (0 negative, 1 positive) and the three-class corpus (2 neutral, 4 positive).
LABELLED_LAYOUT = CsvLayout(label_field=1, text_field=3, labels=(0, 1), has_header=True)
POLARITY_LAYOUT = CsvLayout(
    label_field=0, text_field=5, labels=(0, 2, 4), has_header=False
)


def parse_examples(lines: DataFrame, layout: CsvLayout = LABELLED_LAYOUT) -> DataFrame:
    """Validate ``line_id, csv_line`` rows and extract ``label`` and ``tweet`` from the valid ones.

    Lines are parsed independently, so an unclosed quote cannot affect the next line. The rejection
    reason is the first that applies: ``header``, ``broken`` (bad quoting), ``short`` (too few
    fields) or ``bad_label``.
    """
    line, fields = F.col("csv_line"), F.col("fields")
    label = unquote(F.get(fields, layout.label_field))
    reason = (
        F.when(_is_header(lines, layout), "header")
        .when(is_broken(line, fields), "broken")
        .when(F.size(fields) <= max(layout.label_field, layout.text_field), "short")
        .when(
            ~label.isin([str(valid_label) for valid_label in layout.labels]),
            "bad_label",
        )
    )
    parsed = evaluate_once(
        evaluate_once(lines, fields=split_fields(line)), reason=reason
    )
    return validate_rows(parsed, "csv_line", F.col("reason")).select(
        "line_id",
        F.when(~is_rejected(), label.try_cast("int")).alias("label"),
        F.when(~is_rejected(), unquote(F.get(fields, layout.text_field))).alias(
            "tweet"
        ),
        "reason",
        "raw",
    )


def _is_header(lines: DataFrame, layout: CsvLayout) -> Column:
    # Concatenated files repeat the header, so treat every copy of the first line as a header.
    header_row = lines.orderBy("line_id").first() if layout.has_header else None
    return (
        F.lit(False)
        if header_row is None
        else F.col("csv_line") == header_row["csv_line"]
    )
