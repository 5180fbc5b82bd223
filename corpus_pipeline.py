"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, with all their columns, and the
folder of the tables; its result is written to the shared checkpoint folder and read again,
so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.exact_dedup import exact_duplicates
from cambio.llm.jaccard_join import similar_texts
from cambio.llm.mixing import document_sizes, mix_sources
from cambio.llm.packing import pack_documents
from cambio.llm.quality_rules import judge
from cambio.llm.tables import read
from cambio.session import broadcast_if_small, stage

#: Up to this many document ids are broadcast, so that texts stay where they are.
BROADCAST_IDS = 1_000_000


def _whole(docs: DataFrame) -> DataFrame:
    """Every document in one column ``doc``, so that no name of its own can clash."""
    return docs.select(F.struct("*").alias("doc"))


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose id is in ``chosen``; a missing id matches a missing one.

    Texts are shuffled only where the ids are too many to broadcast.
    """
    ids = broadcast_if_small(stage(chosen.select("doc_id").distinct(), "chosen_ids"), BROADCAST_IDS)
    return _whole(docs).join(ids, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")), "left_semi").select("doc.*")


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the rules learned from ``labels``."""
    return judge(docs, read(spark, data_dir, "labels"), whole=True).where("kept").select("doc.*")


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text: the one with the largest id, and one row of it.

    Only rows whose id occurs more than once are compared by text.
    """
    rows = exact_duplicates(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    chosen = stage(rows.where("kept"), "kept_ids")
    repeated = _only(docs, chosen.where("n > 1"))
    return _only(docs, chosen.where("n = 1")).unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each family of near duplicates: the one with the smallest id."""
    families = similar_texts(docs, width=5, percent=80)
    return _only(docs, families.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    taken = mix_sources(document_sizes(docs)).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = broadcast_if_small(stage(taken, "taken_ids"), BROADCAST_IDS)
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return _whole(docs).join(taken, F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))).select("doc", times).select("doc.*")


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequences: which part of which document lies in which bin."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_dedup),
    ("near-duplicate dedup", near_dedup),
    ("source mix", mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), "corpus_" + name.replace(" ", "_"))
    return docs
