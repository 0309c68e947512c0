"""What belongs together: advertisers that share names and domains, searches that share videos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse import sqlref
from vidpulse.functions.text import strip_ws
from vidpulse.session import work_root


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def connected_names(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``): linked nodes share a root.

    In each round every node joins its smallest neighbour, and links between joined nodes become links
    between what they joined. At least half of the nodes that still have links vanish, on chains as on
    stars, so the rounds grow with the logarithm of the number of nodes. A node with very many links
    is reduced to one minimum by partial aggregation."""
    links = _kept(links.where("a != b").distinct())
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to"))
        # Two jumps along the smallest neighbours, so that sorted chains shrink as fast as others.
        for _ in range(2):
            on = joined.select(F.col("a").alias("_at"), F.col("to").alias("_on"))
            joined = joined.join(on, F.col("to") == F.col("_at")).select("a", F.col("_on").alias("to"))
        joined = _kept(joined)
        of = lambda name: joined.select(F.col("a").alias(name), F.col("to").alias(f"{name}_to"))
        roots = _kept(roots.join(of("root"), "root", "left").select("node", F.coalesce("root_to", "root").alias("root")))
        links = _kept(links.join(of("a"), "a").join(of("b"), "b").where("a_to != b_to")
                      .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct())
    return roots


def advertiser_groups(ads: DataFrame) -> DataFrame:
    """Business names and landing domains that are linked by the ads they share, over any number of steps.

    One row per distinct name: its ``kind``, the ``group_name`` (the smallest business name of its
    group, else the smallest domain) and the number of ads in the group."""
    name = lambda kind, c: F.struct(F.lit(kind).alias("kind"), F.lower(strip_ws(c)).alias("name"))
    names = F.filter(F.array(name("business", "competitor"), name("business", "inserzionista"), name("domain", "dominio")),
                     lambda n: F.coalesce(n["name"] != "", F.lit(False)))
    # Nodes begin with a hash: in a random order few neighbours form long chains.
    node = lambda n: F.concat(F.hex(F.xxhash64(n["kind"], n["name"])), F.lit(" "), n["kind"], F.lit(" "), n["name"])
    named = _kept(ads.select(F.transform(names, node).alias("nodes")).where(F.size("nodes") > 0)
                  .groupBy("nodes").agg(F.count(F.lit(1)).alias("ads")))
    roots = connected_names(named.select(F.col("nodes")[0].alias("a"), F.explode("nodes").alias("b")))
    members = (named.select(F.explode("nodes").alias("node")).distinct().join(roots, "node", "left")
               .select("node", F.coalesce("root", "node").alias("root"),
                       F.regexp_extract("node", r"^\S+ (\w+) ", 1).alias("kind"),
                       F.regexp_extract("node", r"(?s)^\S+ \w+ (.*)$", 1).alias("name")))
    members = _kept(members)
    ads_of = named.select(F.col("nodes")[0].alias("node"), "ads").groupBy("node").agg(F.sum("ads").alias("ads"))
    groups = members.join(ads_of, "node", "left").groupBy("root").agg(
        F.min(F.struct("kind", "name"))["name"].alias("group_name"), F.sum("ads").alias("group_ads"))
    return members.join(groups, "root").select("kind", "name", "group_name", "group_ads")


def keyword_similarity(clean: DataFrame) -> DataFrame:
    """Pairs of keywords that found the same videos: how many they share, and that number divided by
    the videos found under either.

    Videos found under the same keywords are counted together first, so a pair is made once per such set
    and not once per video. The pairs of a large set are made by many tasks."""
    found = clean.where("video_id is not null and keyword is not null").select("keyword", "video_id").distinct()
    sets = (found.groupBy("video_id").agg(F.array_sort(F.collect_list("keyword")).alias("keywords"))
            .groupBy("keywords").agg(F.count(F.lit(1)).alias("videos")))
    firsts = (sets.where(F.size("keywords") > 1).select("videos", "keywords", F.posexplode("keywords").alias("at", "keyword_a"))
              .where(F.col("at") + 1 < F.size("keywords")).repartition("keyword_a"))
    rest = F.slice("keywords", F.col("at") + 2, F.size("keywords"))
    pairs = (firsts.select("videos", "keyword_a", F.explode(rest).alias("keyword_b"))
             .groupBy("keyword_a", "keyword_b").agg(F.sum("videos").alias("shared")))
    sizes = found.groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("keyword").alias(f"keyword_{side}"), F.col("n").alias(f"n_{side}")), f"keyword_{side}")
    return pairs.select("keyword_a", "keyword_b", "shared",
                        (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("similarity"))


# -- reference SQL (DuckDB), compared with the operators in the tests --------------------

KEYWORD_SIMILARITY_SQL = f"""WITH {sqlref.clean_log_cte()},
found AS (SELECT DISTINCT keyword, video_id FROM clean WHERE keyword IS NOT NULL AND video_id IS NOT NULL),
sizes AS (SELECT keyword, count(*) AS n FROM found GROUP BY keyword)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS shared,
  count(*) / (any_value(sa.n) + any_value(sb.n) - count(*)) AS similarity
FROM found a JOIN found b ON a.video_id = b.video_id AND a.keyword < b.keyword
JOIN sizes sa ON sa.keyword = a.keyword JOIN sizes sb ON sb.keyword = b.keyword
GROUP BY a.keyword, b.keyword"""
