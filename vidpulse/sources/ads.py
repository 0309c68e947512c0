"""The competitor ads table, shaped to its seventeen-column schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.schema import ADS_RENAMES

ADS_COUNTERS = ("likes", "comments", "shares", "views")
ADS_SCORES = ("performance", "ctr", "cpc")
ADS_COLUMNS = ["id", "title", "text", "competitor", "platform", "keywords", "advertiser",
               "domain", "ad_type", "geo", *ADS_COUNTERS, *ADS_SCORES]


def conform_ads(raw: DataFrame) -> DataFrame:
    """Rename raw ad columns and default missing counters to 0 and scores to 0.0.

    Text stays as stored (null stays null); no score is computed.
    """
    df = raw.withColumnsRenamed(ADS_RENAMES)
    for c in ADS_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select(
        *[F.col(c) for c in ADS_COLUMNS[:10]],
        *[F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c) for c in ADS_COUNTERS],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ADS_SCORES],
    )


# -- reference SQL (DuckDB), compared with the operator in the tests ---------------------

CONFORM_ADS_SQL = """SELECT id, titolo AS title, testo AS text, competitor, piattaforma AS platform,
  parole_chiave AS keywords, inserzionista AS advertiser, dominio AS domain,
  tipo_annuncio AS ad_type, geo, COALESCE("like", 0) AS likes, COALESCE(commenti, 0) AS comments,
  COALESCE(condivisioni, 0) AS shares, COALESCE(visualizzazioni, 0) AS views,
  COALESCE(performance, 0.0) AS performance, COALESCE(ctr, 0.0) AS ctr, COALESCE(cpc, 0.0) AS cpc
FROM ads"""
