"""Province names that are spelled in several ways."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower()))


def province_spelling_variants(catalog: DataFrame, partner: DataFrame) -> DataFrame:
    """Provinces that differ only by letter case or by composed and decomposed
    letters, with the spelling to prefer: the one most common in the catalog,
    then in the partner's reports, then the first in code-point order.

    Rows are counted by exact spelling first, so Python sees each spelling once.
    """
    fold = F.pandas_udf(_fold, "string")
    spellings = (
        catalog.select("province", F.lit(1).alias("_c"), F.lit(0).alias("_p"))
        .unionByName(partner.select("province", F.lit(0).alias("_c"), F.lit(1).alias("_p")))
        .filter(F.col("province").isNotNull())
        .groupBy("province")
        .agg(F.sum("_c").alias("n_catalog"), F.sum("_p").alias("n_partner"))
        .withColumn("_folded", fold("province"))
    )
    best = F.min(F.struct((-F.col("n_catalog")).alias("c"), (-F.col("n_partner")).alias("p"), "province"))
    groups = spellings.groupBy("_folded").agg(F.count(F.lit(1)).alias("n_spellings"), best.alias("_best")).filter("n_spellings > 1")
    return spellings.join(groups, "_folded").select(
        "province", "n_catalog", "n_partner", "n_spellings", F.col("_best.province").alias("preferred")
    )
