"""Ready-made corpus jobs. Each applies one operator to a whole table of a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    transform,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from gaugeflow.llm.chat import render_perspectives, with_token_masks
from gaugeflow.llm.embeddings import find_near_duplicate_vectors
from gaugeflow.llm.language import fit_language_model, identify_language
from gaugeflow.llm.minhash import find_near_duplicates
from gaugeflow.llm.mixing import cycling_weights, plan_mix
from gaugeflow.llm.packing import tokenize_and_chunk, pack_pieces
from gaugeflow.llm.quality_classifier import fit_quality_classifier, score_quality
from gaugeflow.llm.quality_rules import apply_quality_rules, fit_quality_trees
from gaugeflow.llm.sampling import held_out
from gaugeflow.llm.search import rank_documents
from gaugeflow.llm.shingles import SimilarityRule
from gaugeflow.llm.staging import materialize_table
from gaugeflow.llm.substrings import remove_repeated_spans
from gaugeflow.llm.tables import read_table
from gaugeflow.llm.toxicity import fit_toxicity_model, score_toxicity
from gaugeflow.llm.whitening import Moments, fit_whitening, identity_error, whiten

# What `repeated_spans` returns, in DuckDB's SQL and by the plainest method.
REPEATED_SPANS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), removed AS (
    SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(content, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

# What `benchmark_matches` returns, in DuckDB's SQL and by a plain join on terms.
BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL
), counted AS (
    SELECT *, sum(tf) OVER (PARTITION BY doc_id) AS length, count(*) OVER (PARTITION BY term) AS df,
        count(DISTINCT doc_id) OVER () AS docs, sum(tf) OVER () AS total
    FROM postings
), scores AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * length * docs) // total)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE is_item) JOIN counted USING (term)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""

# Fixed-point embeddings count steps of 1/64 from an origin that keeps them positive.
_STEPS_PER_UNIT = 64
_ORIGIN = 1_000_000


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix as large as the corpus, in which sources weigh 1, 2, 3, 1 and so on."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), cycling_weights)
    words = ["size", "source_size", "target", "taken"]
    return plan.select("doc_id", *words, "source", "rate", "copies")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that an earlier document has, and digest what is left."""
    cut = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    spaced = regexp_replace(
        coalesce("kept_text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = sha2(trim(spaced), 256).alias("kept_sha256")
    return cut.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document after learning from the good labels outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    trusted = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~held_out()
    )
    scored = score_quality(
        docs, fit_quality_classifier(docs.filter(~held_out()), trusted)
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 80 percent of their word pairs."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityRule(shingle_words=2)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the vectors whose cosine is at least 0.95, and count each one's links."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and tokenize every conversation from each participant's side, with loss masks."""
    return with_token_masks(
        render_perspectives(read_table(spark, data_dir, "conversations"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the base rules and by trees fitted outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trees = fit_quality_trees(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return apply_quality_rules(docs, trees).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language after learning from those outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    judged = identify_language(docs, fit_language_model(docs.filter(~held_out())))
    return judged.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; list each piece's place and checksum."""
    pieces = tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten documents that match each benchmark item best by BM25."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, items)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings, in fixed point, to 32 components; one row per vector and component.

    ``deviation`` is the exact squared distance from the mean, times the squared count ``n``; it is
    null beyond 64 bits. ``identity_error`` is measured on the result. Vectors that `fit_whitening`
    cannot use give no rows, nor do those with an entry too large for 64-bit fixed point.
    """

    def in_fixed_point(entry: Column) -> Column:
        steps = _STEPS_PER_UNIT * entry
        return when(F.abs(steps) < 2.0**62, floor(steps) + _ORIGIN)

    fixed = transform("embedding", in_fixed_point).alias("embedding")
    vectors = materialize_table(
        read_table(spark, data_dir, "embeddings").select("vec_id", fixed)
    )
    model = fit_whitening(vectors)
    whitened = whiten(vectors, model)
    error = identity_error(whitened, len(model.variances))
    measured = whitened.withColumn(
        "deviation", _squared_deviation("embedding", model.moments)
    )
    return measured.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.moments.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained)[col("pos")].alias("explained"),
        lit(error).alias("identity_error"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document after learning from the toxicity labels outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(fold=1, folds=3)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def _squared_deviation(vector: str, moments: Moments) -> Column:
    def offset(entry: Column, entry_sum: Column) -> Column:
        return try_subtract(try_multiply(entry, lit(moments.count)), entry_sum)

    def add_square(so_far: Column, term: Column) -> Column:
        return try_add(so_far, try_multiply(term, term))

    offsets = zip_with(vector, lit(moments.sums).cast("array<long>"), offset)
    return aggregate(offsets, lit(0).cast("long"), add_square)
