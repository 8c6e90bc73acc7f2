"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left and returns those to
go on with, in the same columns; the last returns pieces of token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscat.llm.common import documents, stretches, written
from seiscat.llm.line_chunks import drop_repeated_lines
from seiscat.llm.line_quality import keep_good_documents, line_model
from seiscat.llm.mixing import mix_sources
from seiscat.llm.packing import pack_documents
from seiscat.llm.simhash import drop_near_duplicates
from seiscat.llm.tokenizing import tokenizer_json
from seiscat.sources.tables import read_table


# Documents of the mixed order that are packed by likeness.
STRETCH_ROWS = 4096


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are mostly boilerplate."""
    return keep_good_documents(docs, line_model(docs, read_table(spark, tables_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out runs of lines that an earlier document has; ``n_chars`` follows."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put documents in mixed order, with small sources read more than once."""
    return mix_sources(docs).orderBy("slot", "place").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and fill sequences with related ones out of the same
    stretch of the mixed order, so that sequences keep the mix."""
    return pack_documents(docs, tokenizer_json(), stretch=stretches(STRETCH_ROWS))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next reads it."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
