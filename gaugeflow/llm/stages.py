"""Pipeline stages that wrap the corpus operators, each returning the documents it retains.

A stage takes a Spark session, the documents and the input data directory. Unless a stage documents
otherwise, every column passes through unchanged regardless of its name. Empty input gives empty
output. A text of any length is processed in full, by one task at a time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    length,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from gaugeflow.errors import ValidationError
from gaugeflow.llm.language import fit_language_model, identify_language
from gaugeflow.llm.minhash import find_near_duplicates
from gaugeflow.llm.mixing import apply_mix, cycling_weights, plan_mix, tie_breaker
from gaugeflow.llm.packing import tokenize_and_chunk, pack_pieces
from gaugeflow.llm.sampling import held_out
from gaugeflow.llm.substrings import remove_repeated_spans
from gaugeflow.llm.subwords import SubwordModel


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    *,
    model: SubwordModel | None = None
) -> DataFrame:
    """Drop documents rejected by the language ``model``, which by default is trained on ``lang``.

    Null texts and texts with no letters are dropped. If no model is given and none of the remaining
    documents has a language label, raises ``ValidationError`` instead of dropping them all.
    """
    if model is None:
        model = fit_language_model(docs.filter(~held_out()))
        model = model if model.classes else fit_language_model(docs)
    if not model.classes and not docs.filter(col("text").rlike(r"\p{L}")).isEmpty():
        raise ValidationError(
            "No document has a language to learn from; pass a fitted model"
        )
    return (
        identify_language(_wrap_in_struct(docs), model)
        .filter(~col("rejected"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Rows with a null id or no words belong to no cluster and are kept. Rows that share an id are
    deduplicated by lowest text hash, then by lowest `tie_breaker`.
    """
    dedup_status = (
        find_near_duplicates(docs)
        .groupBy("doc_id")
        .agg(bool_and("kept").alias("kept"), count("*").alias("rows"))
    )
    wrapped = _wrap_in_struct(docs)
    flagged_ids = dedup_status.filter(~col("kept") | (col("rows") > 1))
    deduplicated = (
        wrapped.join(flagged_ids.filter("kept"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_by("row", struct(xxhash64("row.text"), tie_breaker())).alias("row"))
    )
    unflagged = wrapped.join(flagged_ids, "doc_id", "left_anti")
    return unflagged.select("row.*").union(deduplicated.select("row.*"))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document from ``text``, and update ``n_chars``.

    Documents that lose all their words are dropped. Those that had no words are left unchanged.
    """
    row_without_text = col("row").withField("text", lit(""))
    deduplicated = remove_repeated_spans(
        _wrap_in_struct(docs).withColumn("row", row_without_text)
    )
    is_changed = col("n_removed") > 0
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length("kept_text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    retained = deduplicated.filter(~is_changed | (col("n_removed") < col("n_words")))
    return retained.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents so that the sources, sorted by name, have weights 1, 2, 3, 1, and so on.

    Upsampled copies keep the original document id. Texts with no words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, cycling_weights))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each distinct document once, then pack the chunks of all its copies into sequences.

    Returns the columns of `packing.pack_pieces` instead of the document columns, plus ``copy``,
    a zero-based index over rows with the same id and text.
    """
    distinct_docs = docs.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    chunks = tokenize_and_chunk(distinct_docs, keep=["copies"])
    copy_index = explode(sequence(lit(0), col("copies") - 1))
    return pack_pieces(chunks.withColumn("copy", copy_index).drop("copies"))


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct so that operator output columns cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
