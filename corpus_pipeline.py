"""From raw documents to training tokens: filter, de-duplicate, decontaminate, mask and encode.

Every stage takes (session, documents, folder of the landed tables) and returns
a table; it is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercator.llm.decontaminate import drop_contaminated
from mercator.llm.near_duplicates import drop_near_duplicates
from mercator.llm.piece_transducer import add_pieces
from mercator.llm.secret_scan import mask_secrets
from mercator.llm.toxicity import drop_toxic
from mercator.storage import read_table, write_table

STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("sub-word encoding", add_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the whole documents table; returns the encoded documents."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, base_dir), spark, name.replace(" ", "_"))
    return docs
