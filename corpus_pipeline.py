"""Clean and tokenize documents: remove toxic text, near duplicates, repeated passages and benchmark contamination.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns, regardless of name.
Every stage processes text without truncation and returns an empty DataFrame for empty input.

Each stage operates on the previous stage's output. If several documents quote a benchmark item, passage
deduplication removes it from all but the first, and decontamination then drops that document. The item is
removed from the corpus, but the surrounding text in the other documents remains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.decontamination import drop_contaminated
from playmart.llm.frames import read_table, release_finished_jobs
from playmart.llm.jaccard import drop_near_duplicate_docs
from playmart.llm.queries import token_report
from playmart.llm.repeats import deduplicate_passages
from playmart.llm.toxicity import fit_toxicity
from playmart.scratch import ScratchScope, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop toxic rows. Without labels, keep all rows.

    Null text is scored as an empty string. Duplicate rows and rows with a null id are scored on their own text.
    """
    return fit_toxicity(docs, read_table(spark, sf_dir, "labels")).without_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Rows with blank or null text, rows with a null id and duplicate rows of a retained id are also kept.
    """
    return drop_near_duplicate_docs(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and recompute ``n_chars``.

    No rows are dropped. Null text becomes empty, and rows sharing an id are not deduplicated against each other.
    """
    deduped = deduplicate_passages(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of each id containing a benchmark item. Keep rows with empty or null text, or a null id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and digests of the ids and decoded text per row, including duplicates. Null text has none."""
    # Free memory first: both jobs in this stage send the full token rank table to their tasks.
    release_finished_jobs(spark)
    tokens = token_report(docs)
    release_finished_jobs(spark)
    return tokens


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    *filters, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchScope() as scope:
        for _, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir))
        return scope.keep(final_stage(spark, docs, sf_dir))
