"""Turns raw documents into packed training rows, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the
folder of the other tables, and returns a DataFrame.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fwlens.llm.decontamination import drop_contaminated
from fwlens.llm.language_id import keep_known_languages
from fwlens.llm.mixing import plan_mix
from fwlens.llm.packing import pack_documents
from fwlens.llm.simhash import keep_one_per_group
from fwlens.llm.tables import read_table
from fwlens.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts in none of the known languages."""
    return keep_known_languages(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_per_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a good part is benchmark text."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources meet their target weights."""
    return plan_mix(docs).documents()


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenises the documents and packs them into training rows."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_sources),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written to the shared folder
    before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
