"""Ready-to-run jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet table per name
(``video_log``, ``video_state``, ``state_batch``, ``api_responses``, ``feed_responses``,
``ads``). A job reads whole tables, runs the library operators with their default
parameters and returns a lazy DataFrame; only jobs whose purpose is to write (reports,
table versions, streams) run an action before returning what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import approx as AP
from vidpulse.operators import browse as B
from vidpulse.operators import clean as C
from vidpulse.operators import insights as I
from vidpulse.operators import latest as L
from vidpulse.operators import outlook as O
from vidpulse.operators import quality as Q
from vidpulse.operators import recent as R
from vidpulse.operators import relations as RL
from vidpulse.operators import summaries as SM
from vidpulse.operators import trends as TR
from vidpulse.operators import upsert as U
from vidpulse.plans import analytics as AN
from vidpulse.plans import curation as CU
from vidpulse.session import fresh_dir, use_utc
from vidpulse.sources import ads as AD
from vidpulse.sources import api as A
from vidpulse.sources import feed as FD
from vidpulse.sources import tables as S


def _raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return S.scan_observations(spark, S.table_path(tables_dir, "video_log"))


def _clean_log(spark: SparkSession, tables_dir: str, compat: bool = False) -> DataFrame:
    return C.clean_observations(_raw_log(spark, tables_dir), compat)


# -- scans and cleaning ------------------------------------------------------------------

def scan_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole observation log in working names, values as stored."""
    return _raw_log(spark, tables_dir)


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per stored log row: typed counters, parsed UTC times, normalized labels."""
    return _clean_log(spark, tables_dir)


def coerce_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters read as integers and the rate as a double, junk and nulls as zero."""
    return C.coerce_metrics(_raw_log(spark, tables_dir)).select(
        "seq", "views", "likes", "comments", "engagement_rate")


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection and publish times parsed from their stored text, text kept."""
    return C.parse_timestamps(_raw_log(spark, tables_dir)).select(
        "seq", "collected_raw", "collected_at", "published_raw", "published_at")


def normalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword and region trimmed and case-folded so spelling variants group together."""
    return C.normalize_labels(_raw_log(spark, tables_dir)).select("seq", "keyword", "region")


def recompute_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's stored rate beside the rate recomputed from its counters (2 decimals)."""
    return C.recompute_engagement(_clean_log(spark, tables_dir), digits=2)


def snapshot_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's snapshot: its collection time floored to the UTC minute."""
    return C.snapshot_buckets(_clean_log(spark, tables_dir), grain="minute")


def conform_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log and state layouts in one observation schema, tagged by layout."""
    use_utc(spark)
    log = S.read_log(spark, S.table_path(tables_dir, "video_log"))
    state = S.read_state(spark, S.table_path(tables_dir, "video_state"))
    return C.conform_observations(log, state)


# -- per-video ranking -------------------------------------------------------------------

def latest_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean dataset: each video's newest observation."""
    return L.latest_per_video(_clean_log(spark, tables_dir))


def previous_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's second-newest observation."""
    return L.previous_per_video(_clean_log(spark, tables_dir))


def attach_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's newest metrics beside those of its previous observation."""
    return L.attach_previous(_clean_log(spark, tables_dir))


# -- trends ------------------------------------------------------------------------------

def trend_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: each video's growth in views, likes and rate since its previous observation."""
    return TR.trend_per_video(_clean_log(spark, tables_dir))


def trend_per_video_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-video trend as the old reports computed it."""
    return TR.trend_per_video(_clean_log(spark, tables_dir, compat=True), compat=True)


def trend_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword, mean metrics in the latest minute snapshot against the one before."""
    return TR.trend_per_keyword(_clean_log(spark, tables_dir), grain="minute")


def trend_per_keyword_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword trend as the old reports computed it."""
    return TR.trend_per_keyword(_clean_log(spark, tables_dir, compat=True), grain="minute",
                                compat=True)


def trend_per_keyword_scoped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword, mean metrics in its own two latest snapshots."""
    return TR.trend_per_keyword(_clean_log(spark, tables_dir), grain="minute", scope="keyword")


def keyword_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword trend at day grain."""
    return TR.trend_per_keyword(_clean_log(spark, tables_dir), grain="day")


def latest_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two latest distinct minute snapshots of the log."""
    return TR.latest_snapshots(_clean_log(spark, tables_dir), grain="minute")


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the two latest snapshots, tagged current or previous."""
    return TR.snapshot_rows(_clean_log(spark, tables_dir), grain="minute")


def keyword_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and keyword: mean views, likes and rate and observed videos."""
    return TR.keyword_stats(_clean_log(spark, tables_dir), grain="minute")


def top_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five videos whose engagement rate grew most."""
    return TR.top_videos(TR.trend_per_video(_clean_log(spark, tables_dir), sort=False), k=5)


def top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five keywords whose mean engagement rate grew most."""
    return TR.top_keywords(TR.trend_per_keyword(_clean_log(spark, tables_dir), sort=False), k=5)


def daily_video_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's views day by day with the change from its previous observed day."""
    return TR.daily_video_growth(_clean_log(spark, tables_dir))


def channel_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, mean metrics on the latest collection day against the day before."""
    return TR.channel_trend(_clean_log(spark, tables_dir), grain="day")


# -- quality -----------------------------------------------------------------------------

def _stored_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return S.read_log(spark, S.table_path(tables_dir, "video_log"))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five quality counts of the log after coercion, before deduplication."""
    return Q.validation_summary(_clean_log(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row whose video id occurs more than once."""
    return Q.duplicate_rows(_raw_log(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts per stored log column, for columns that have nulls."""
    return Q.null_profile(_stored_log(spark, tables_dir))


def date_format_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish-time values that do not start like a date."""
    return Q.date_format_violations(_stored_log(spark, tables_dir), "data_pubblicazione")


def negative_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative values per counter column."""
    return Q.negative_counts(_clean_log(spark, tables_dir))


def suspicious_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with likes but no views."""
    return Q.suspicious_rows(_clean_log(spark, tables_dir))


def raw_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated ids, nulls, date shapes and negative counters as one tagged report."""
    return Q.raw_quality_checks(_stored_log(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored at least an hour after a newer observation had been stored."""
    return Q.late_arrivals(_clean_log(spark, tables_dir), min_lag=3600)


def replayed_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows stored more than once with a new id."""
    return Q.replayed_collections(_stored_log(spark, tables_dir))


def state_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored state table reconciled with the state derived from the log."""
    state = S.read_state(spark, S.table_path(tables_dir, "video_state"))
    return Q.state_drift(state, _clean_log(spark, tables_dir))


def rate_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword, rows whose stored rate differs from the recomputed one."""
    return Q.rate_mismatches(_clean_log(spark, tables_dir), digits=2)


# -- recent slices -----------------------------------------------------------------------

def _some_keyword(raw: DataFrame) -> str | None:
    """The first stored keyword in sort order: the job's example lookup, since a whole-table
    job has no user input. Callers of the operator pass their own keyword."""
    row = raw.where(F.col("keyword").isNotNull()).agg(F.min("keyword").alias("k")).first()
    return None if row is None else row["k"]


def filter_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log rows stored under one keyword, matched exactly."""
    raw = _raw_log(spark, tables_dir)
    keyword = _some_keyword(raw)
    return R.filter_keyword(raw, keyword if keyword is not None else "")


def recent_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's ten newest rows and the ten before them, with positions."""
    return R.recent_slices(_clean_log(spark, tables_dir), n=10)


def positional_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword, changes between same-position rows of the two recent slices."""
    return R.positional_deltas(_clean_log(spark, tables_dir), n=10)


def video_pair_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword, changes for videos present in both recent slices."""
    return R.video_pair_deltas(_clean_log(spark, tables_dir), n=10)


def recent_mean_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rate of each keyword's ten newest rows."""
    return R.recent_mean_engagement(_clean_log(spark, tables_dir), n=10)


# -- browsing ----------------------------------------------------------------------------

def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.latest_per_video(_clean_log(spark, tables_dir))


def search_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-dataset rows whose title or channel matches a pattern, ignoring case."""
    return B.search_text(_latest(spark, tables_dir), B.EXAMPLE_PATTERN).select(
        "seq", "video_id", "title", "channel")


def filter_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-dataset rows of one channel, or all rows when no channel is chosen."""
    return B.filter_channel(_latest(spark, tables_dir), None).select("seq", "video_id", "channel")


def sort_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean dataset ranked by views, highest first."""
    return B.sort_by_metric(_latest(spark, tables_dir), "views")


def channel_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct channels offered as a browse filter."""
    return B.channel_list(_latest(spark, tables_dir))


def browse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search and channel filter over the clean dataset, ranked, with the result count."""
    return B.browse(_latest(spark, tables_dir), pattern=B.EXAMPLE_PATTERN, channel=None,
                    metric="engagement_rate")


def result_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clean-dataset rows the browse filters keep."""
    return B.result_count(_latest(spark, tables_dir), pattern=B.EXAMPLE_PATTERN, channel=None)


def dashboard_browse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records searched, filtered and ranked as the dashboard shows them. Feeds that give no
    records are counted by kind in a printed line."""
    feeds = S.read_feed_responses(spark, S.table_path(tables_dir, "feed_responses"))
    for kind, n in FD.feed_errors(feeds).groupBy("kind").count().collect():  # two kinds at most
        print(f"feeds without records: {n} {kind}")
    return B.dashboard_browse(FD.parse_feed(feeds), pattern=None, channel=None, metric="views")


# -- insights ----------------------------------------------------------------------------

def video_keyword_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video and day, the keywords it was found under, gained and lost."""
    return I.video_keyword_migration(_clean_log(spark, tables_dir))


def request_latency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed request, how long after its collection time it came."""
    clean = _clean_log(spark, tables_dir)
    landings, requests = (spark.read.parquet(S.table_path(tables_dir, t)) for t in ("request_landings", "log_requests"))
    return I.request_latency_audit(landings, requests, clean)


def title_term_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title word, its videos and their mean engagement against all."""
    return I.title_term_engagement(_latest(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation counts and the fastest growing keywords and videos."""
    return I.run_summary(_clean_log(spark, tables_dir))


# -- summaries ---------------------------------------------------------------------------

def video_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video: observations, time span, keywords and peak views."""
    return SM.video_history(_clean_log(spark, tables_dir))


def channel_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: videos, total current views and mean rate."""
    return SM.channel_engagement(_latest(spark, tables_dir))


def keyword_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword and region: observations, videos and mean rate over the history."""
    return SM.keyword_region_summary(_clean_log(spark, tables_dir))


def engagement_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement by video age at collection, in day buckets."""
    return SM.engagement_by_age(_clean_log(spark, tables_dir))


def keyword_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword and day: collections, observations and distinct videos."""
    return SM.keyword_daily_volume(_clean_log(spark, tables_dir))


def keyword_video_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct videos ever found under each keyword."""
    return SM.keyword_video_reach(_clean_log(spark, tables_dir))


def _ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return S.read_ads(spark, S.table_path(tables_dir, "ads"))


def ads_platform_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ad platform: ads, total views and mean known CTR and CPC."""
    return SM.ads_platform_summary(_ads(spark, tables_dir))


def channel_share_of_voice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and keyword, each channel's share of observations and views."""
    return SM.channel_share_of_voice(_clean_log(spark, tables_dir))


def ad_video_keyword_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ad-targeted keyword, mean ad CTR beside mean video engagement under it."""
    return SM.ad_video_keyword_engagement(_ads(spark, tables_dir), _clean_log(spark, tables_dir))


def competitor_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per competitor and platform: ads, views, targeted keywords and those shared with videos."""
    return SM.competitor_activity(_ads(spark, tables_dir), _clean_log(spark, tables_dir))


def ads_keyword_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: ads targeting it and video observations collected under it."""
    return SM.ads_keyword_overlap(_ads(spark, tables_dir), _clean_log(spark, tables_dir))


def conform_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ads in the seventeen-column ads schema with defaults."""
    return AD.conform_ads(_ads(spark, tables_dir))


def approx_keyword_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct videos per keyword (HyperLogLog++)."""
    return AP.approx_keyword_reach(_clean_log(spark, tables_dir))


def approx_engagement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile rate per keyword."""
    return AP.approx_engagement_quantiles(_clean_log(spark, tables_dir))


def approx_top_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty channels with the most log rows."""
    return AP.approx_top_channels(_stored_log(spark, tables_dir), k=20)


# -- landed responses --------------------------------------------------------------------

def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return S.read_api_responses(spark, S.table_path(tables_dir, "api_responses"))


def _feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return S.read_feed_responses(spark, S.table_path(tables_dir, "feed_responses"))


def parse_search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video hits among the first ten items of each landed search body."""
    return A.parse_search_hits(_responses(spark, tables_dir))


def parse_video_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned videos of each landed details body with integer counters."""
    return A.parse_video_details(_responses(spark, tables_dir))


def enrich_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details rows of videos that were hits of the same request."""
    return A.enrich_hits(_responses(spark, tables_dir))


def stamp_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected rows stamped with keyword, region and collection time text."""
    return A.stamp_collection(_responses(spark, tables_dir), style="iso")


def collect_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses turned into observation rows for the log or the state."""
    return A.collect_observations(_responses(spark, tables_dir))


def collection_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed request: items, hits, details, kept and lost rows, readability."""
    return A.collection_run_stats(_responses(spark, tables_dir))


def region_default_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed region text: requests and the region they resolve to."""
    return A.region_default_audit(_responses(spark, tables_dir))


def parse_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of feed bodies whose status is ok."""
    return FD.parse_feed(_feeds(spark, tables_dir))


def feed_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed bodies that yield no records: error statuses and unreadable bodies."""
    return FD.feed_errors(_feeds(spark, tables_dir))


# -- upserts and state -------------------------------------------------------------------

def _state_and_batch(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return (S.read_state(spark, S.table_path(tables_dir, "video_state")),
            S.read_batch(spark, S.table_path(tables_dir, "state_batch")))


def upsert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the state batch lands: rows added, updated and ignored."""
    current, batch = _state_and_batch(spark, tables_dir)
    return U.upsert_counts(current, batch)


def upsert_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state batch merged into the state table, written as a new version."""
    current, batch = _state_and_batch(spark, tables_dir)
    return AN.upsert_and_write(current, batch, fresh_dir(spark, "video_state"))


def rebuild_state_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state table derived from the log, written as a new version."""
    return AN.rebuild_state(_clean_log(spark, tables_dir), fresh_dir(spark, "state_from_log"))


# -- runs that write ---------------------------------------------------------------------

def run_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch analytics run: validate, trend and write three CSV reports."""
    return AN.run_analytics(_raw_log(spark, tables_dir), fresh_dir(spark, "reports"))


def write_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean dataset and both trends written as headed CSV reports."""
    clean = _clean_log(spark, tables_dir)
    return AN.write_reports(L.latest_per_video(clean), TR.trend_per_video(clean),
                            TR.trend_per_keyword(clean, grain="minute"),
                            fresh_dir(spark, "reports"))


def append_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected rows appended to the date-partitioned log, read back whole."""
    return AN.append_and_read(spark, _responses(spark, tables_dir), fresh_dir(spark, "video_log"),
                              S.table_path(tables_dir, "video_log"))


def collect_and_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected rows appended to the log, then recent slices compared per keyword."""
    return AN.collect_and_compare(spark, _responses(spark, tables_dir),
                                  fresh_dir(spark, "video_log"), S.table_path(tables_dir, "video_log"))


def curate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without copies and unusable rows, written by collection day beside a quarantine."""
    use_utc(spark)
    return CU.curate_history(S.read_log(spark, S.table_path(tables_dir, "video_log")), fresh_dir(spark, "history"))


def merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history of the observations in the log, landed responses, dashboard feeds and state table."""
    return CU.merge_history(S.read_log(spark, S.table_path(tables_dir, "video_log")), _responses(spark, tables_dir),
                            _feeds(spark, tables_dir), S.read_state(spark, S.table_path(tables_dir, "video_state")),
                            fresh_dir(spark, "merged"))


def thin_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without old rows that no trend needs, which are written to an archive."""
    use_utc(spark)
    return CU.thin_history(S.read_log(spark, S.table_path(tables_dir, "video_log")), fresh_dir(spark, "thinned"))


# -- searches and spending ---------------------------------------------------------------

def search_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which videos rose, fell, came and went since the same search was last made."""
    return I.search_rank_changes(_responses(spark, tables_dir))


def ad_spend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What competitors spend on ads, per competitor and keyword, with subtotals."""
    return SM.ad_spend_report(_ads(spark, tables_dir))


# -- relations and outlook ---------------------------------------------------------------

def advertiser_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business names and landing domains grouped by the ads that they share."""
    return RL.advertiser_groups(S.read_ads(spark, S.table_path(tables_dir, "ads")))


def keyword_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of keywords by the share of videos that both found."""
    return RL.keyword_similarity(_clean_log(spark, tables_dir))


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dashboard record beside what the log knew of its video at that time."""
    return O.feed_freshness(_feeds(spark, tables_dir), _clean_log(spark, tables_dir))


def channel_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's views against the median of its channel."""
    return O.channel_outliers(_clean_log(spark, tables_dir))


def view_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's views in a week, and a check on its last observed day."""
    return O.view_forecast(_clean_log(spark, tables_dir))
