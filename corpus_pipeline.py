"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``; ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last return unmodified
input rows with all their columns. Null text is treated as empty, ids may be null or duplicated,
and every stage accepts an empty table.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftmend.llm import queries as production
from driftmend.llm.corpus import drop_documents
from driftmend.llm.decontamination import find_leaked_passages
from driftmend.llm.mixing import plan_mix
from driftmend.llm.quality import score_quality
from driftmend.llm.simhash import drop_near_duplicates, cluster_by_simhash
from driftmend.queries.dataset import read_table
from driftmend.runtime import build_session, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Keep all rows if a label class is missing."""
    labels = production.load_training_labels(spark, sf_dir)
    scores = score_quality(docs, labels, production.QUALITY_RANKING_CONFIG)
    return drop_documents(docs, scores.filter("NOT accepted"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster."""
    clusters = cluster_by_simhash(
        docs, production.SHINGLE_WORDS, production.MAX_HAMMING_DISTANCE
    )
    return drop_near_duplicates(docs, clusters)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains a benchmark passage, along with its duplicates."""
    return drop_documents(
        docs, find_leaked_passages(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times per the mix plan. Empty ones are dropped."""
    return plan_mix(docs, production.MIX_CONFIG).fetch(docs)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to token files and return an index of their locations.

    The storage order of the rows is preserved, which is the shuffled order from the mix stage.
    """
    position_columns = {
        "file": F.input_file_name(),
        "split": F.input_file_block_start(),
        "row": F.monotonically_increasing_id(),
    }
    docs_with_position = docs.select("doc_id", "text").withColumns(position_columns)
    return production.write_and_index_tokens(
        docs_with_position, folder, order_by=list(position_columns)
    )


STAGES = [
    ("quality", filter_quality),
    ("simhash_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Apply :data:`STAGES` to ``documents`` and return the token file index.

    Each stage's output is written under ``spark.checkpoint.dir``, as are the token files unless
    ``token_folder`` is given.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"folder": token_folder} if stage is encode_tokens else {}
        result = stage(spark, docs, sf_dir, **options)
        path = new_scratch_path(spark, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line or from ``spark-submit``."""
    parser = ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="new folder for the token files, their manifest and index"
    )
    arguments = parser.parse_args()
    index = run(build_session(), arguments.data_dir, arguments.output)
    index.write.parquet(f"{arguments.output}/index")


if __name__ == "__main__":
    main()
