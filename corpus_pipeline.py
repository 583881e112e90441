"""Five-stage pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.llm import stages
from gaugeflow.llm.staging import Staging, materialize_table
from gaugeflow.llm.tables import read_table

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("minhash_near_dedup", stages.drop_near_duplicates),
    ("substring_dedup", stages.drop_repeated_passages),
    ("source_mixing", stages.mix_sources),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, each reading the previous stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, packing_stage) = STAGES
    with Staging() as staging:
        previous_tables = []
        for _, stage in filter_stages:
            docs = staging.table(stage(spark, docs, sf_dir))
            staging.drop(*previous_tables)
            previous_tables = [docs]
        return materialize_table(packing_stage(spark, docs, sf_dir))
