"""One entry point per query: `name(spark, tables_dir) -> DataFrame`.

`tables_dir` is a folder (any Hadoop-compatible URI) holding the tables
as `<name>.parquet`: `trend_snapshots` (the raw feed), `feed_files` (the
landing CSV files) and `category_docs` (the category list document).
Each entry reads what it needs, types the feed with the shared rules and
hands the DataFrames to the plan that does the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.plans import reports
from trendlens.sources.categories import category_items_by_position as _items_by_position
from trendlens.sources.categories import category_names, load_category_dimension as _flatten
from trendlens.sources.snapshots import type_snapshots as _type
from trendlens.sources.tables import read_category_docs, read_table, read_trend_snapshots
from trendlens.plans import categories as _cat
from trendlens.plans import channels as _chan
from trendlens.plans import feed_quality as _qual
from trendlens.plans import tags as _tags
from trendlens.plans import videos as _vid
from trendlens.plans import approximate as _approx
from trendlens.plans import graphs as _graphs
from trendlens.plans import models as _models
from trendlens.plans import removals as _removals
from trendlens.plans import renames as _renames
from trendlens.plans import report_changes as _changes
from trendlens.plans import runs as _runs
from trendlens.plans import sites as _sites
from trendlens.plans import tag_sets as _tag_sets
from trendlens.plans import tag_summaries as _tag_summaries
from trendlens.plans import totals as _totals
from trendlens.streaming import feed_streams as _streams
from trendlens.streaming.sources import feed_files_stream, snapshot_stream, stored_table
from trendlens.streaming.tables import run_until_caught_up
from trendlens.plans import building_blocks as _bb


def typed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot table typed by the shared rules (a lazy projection)."""
    return _type(read_trend_snapshots(spark, tables_dir))


def typed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed of the year before, typed by the same rules."""
    return _type(read_table(spark, tables_dir, "trend_archive"))


def names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category id to title, one row per id, ready to broadcast."""
    return category_names(read_category_docs(spark, tables_dir))


# ---- the six reports


def top_trending_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 videos with the most feed rows, with their latest title, description and counters."""
    return reports.top_trending_videos(typed_feed(spark, tables_dir))


def top_trending_videos_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row of the 10 most-seen videos."""
    return reports.top_trending_videos_history(typed_feed(spark, tables_dir))


def top_trending_videos_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top trending videos as one nested document with each video's history."""
    return reports.top_trending_videos_document(typed_feed(spark, tables_dir))


def weekly_top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Monday-to-Sunday week, the category whose videos gained the most views inside it."""
    return reports.weekly_top_category(typed_feed(spark, tables_dir), names(spark, tables_dir))


def weekly_top_category_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly top category report as one document, newest week first."""
    return reports.weekly_top_category_document(typed_feed(spark, tables_dir), names(spark, tables_dir))


def weekly_category_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category ranked inside every week by in-week view gain."""
    return reports.weekly_category_ranking(typed_feed(spark, tables_dir), names(spark, tables_dir))


def weekly_video_view_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views each video gained inside each week, per category."""
    return reports.weekly_video_view_gain(typed_feed(spark, tables_dir))


def period_top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly top category rule applied to 30-day periods."""
    return reports.period_top_category(typed_feed(spark, tables_dir), names(spark, tables_dir))


def top_tags_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30-day period, the 10 tags carried by the most distinct videos."""
    return reports.top_tags_per_period(typed_feed(spark, tables_dir))


def top_tags_per_period_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag report under its legacy counting rule."""
    return reports.top_tags_per_period_literal(typed_feed(spark, tables_dir))


def top_tags_per_period_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag report as one document, periods oldest first."""
    return reports.top_tags_per_period_document(typed_feed(spark, tables_dir))


def list_tag_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30-day periods holding dated rows, numbered oldest first."""
    return reports.list_tag_periods(typed_feed(spark, tables_dir))


def top_channels_by_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 channels with the largest sum of their videos' peak views."""
    return reports.top_channels_by_views(typed_feed(spark, tables_dir))


def top_channels_by_views_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top channels by views as one document in rank order."""
    return reports.top_channels_by_views_document(typed_feed(spark, tables_dir))


def top_channels_by_trending_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 channels whose distinct videos add up to the most trending days."""
    return reports.top_channels_by_trending_days(typed_feed(spark, tables_dir))


def top_channels_by_trending_days_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel trending-days report under its legacy rule."""
    return reports.top_channels_by_trending_days_literal(typed_feed(spark, tables_dir))


def top_channels_by_trending_days_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top channels by trending days as one document in rank order."""
    return reports.top_channels_by_trending_days_document(typed_feed(spark, tables_dir))


def top_videos_by_like_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known category, the 10 videos with the best like ratio above 100,000 views."""
    return reports.top_videos_by_like_ratio(typed_feed(spark, tables_dir), names(spark, tables_dir))


def top_videos_by_like_ratio_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The like-ratio report as one document grouped by category."""
    return reports.top_videos_by_like_ratio_document(typed_feed(spark, tables_dir), names(spark, tables_dir))


# ---- ingest and dimension


def type_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the raw feed once, store it as a Parquet table partitioned by day, and return that table."""
    from trendlens.session import new_work_dir
    from trendlens.sources.snapshots import read_typed_feed, write_typed_feed

    out = new_work_dir(spark, "typed_feed")
    feed = typed_feed(spark, tables_dir)
    write_typed_feed(feed, out)
    return read_typed_feed(spark, out, feed.schema)


def load_category_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (id, title) row per item of the category document."""
    return _flatten(read_category_docs(spark, tables_dir))


def category_items_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category ids and titles paired by their position in the document."""
    return _items_by_position(read_category_docs(spark, tables_dir))


# ---- landing files and the batch job


def _feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.sources.landing_csv import read_feed_files_table
    from trendlens.sources.tables import table_path

    return read_feed_files_table(spark, table_path(tables_dir, "feed_files"))


def ingest_feed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every landing file, write the typed rows as a Parquet table and return that table."""
    from trendlens.session import new_work_dir
    from trendlens.sources.landing_csv import ingest_feed_csv as _ingest

    out = new_work_dir(spark, "typed_landing_feed")
    _ingest(_feed_files(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def csv_landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: header size, records, missing and extra columns, CRLF header, ragged records."""
    from trendlens.sources.landing_csv import csv_landing_file_audit as _audit

    return _audit(_feed_files(spark, tables_dir))


def run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch job into a fresh output folder under the checkpoint folder."""
    from trendlens.plans.batch_reports import run_reports as _run
    from trendlens.session import new_work_dir

    return _run(spark, _feed_files(spark, tables_dir), read_category_docs(spark, tables_dir),
                new_work_dir(spark, "reports"))


def daily_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily refresh over the files landed so far, then once more with nothing new."""
    from trendlens.plans.batch_reports import refresh_reports
    from trendlens.session import new_work_dir

    state = new_work_dir(spark, "daily_refresh")
    files = _feed_files(spark, tables_dir)
    docs = read_category_docs(spark, tables_dir)
    refresh_reports(spark, files, docs, state)
    return refresh_reports(spark, files, docs, state)


# ---- videos, channels, categories, tags, feed quality


def video_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per video: date span, trending days, rows, peak views, latest attributes."""
    return _vid.video_lifetime_summary(typed_feed(spark, tables_dir))


def daily_view_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video day, views gained since the video's previous trending day."""
    return _vid.daily_view_gain(typed_feed(spark, tables_dir))


def falling_counter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video days whose views fell below the previous trending day's."""
    return _vid.falling_counter_report(typed_feed(spark, tables_dir))


def longest_trending_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 longest runs of consecutive trending days of one video."""
    return _vid.longest_trending_streaks(typed_feed(spark, tables_dir))


def trending_reentries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each return of a video to trending after days off, with the gap and the new streak's length."""
    return _vid.trending_reentries(typed_feed(spark, tables_dir))


def new_videos_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, distinct videos split into new and returning."""
    return _vid.new_videos_per_day(typed_feed(spark, tables_dir))


def daily_top_videos_by_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the 10 videos with the most views."""
    return _vid.daily_top_videos_by_views(typed_feed(spark, tables_dir))


def weekly_top_videos_by_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week, the 10 videos that gained the most views inside it."""
    return _vid.weekly_top_videos_by_gain(typed_feed(spark, tables_dir))


def title_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For videos whose title changed, each title's first and last day."""
    return _vid.title_change_history(typed_feed(spark, tables_dir))


def video_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each video's title, channel, category and tags, in a stored table that each landing is merged into."""
    from trendlens.session import new_work_dir

    table = new_work_dir(spark, "attribute_history")
    for landed in _landings(read_trend_snapshots(spark, tables_dir)):
        merged = _vid.merge_attribute_history(spark, table, _type(landed))
    return merged


def sample_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row of a reproducible one-percent sample of videos."""
    return _vid.sample_videos(read_trend_snapshots(spark, tables_dir))


def channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per channel: videos, rows, trending days, summed peak views, date span."""
    return _chan.channel_summary(typed_feed(spark, tables_dir))


def top_channels_by_views_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the 10 channels with the largest summed peak views there."""
    return _chan.top_channels_by_views_per_category(typed_feed(spark, tables_dir))


def channel_title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos seen under two or more channel titles."""
    return _chan.channel_title_variants(typed_feed(spark, tables_dir))


def like_ratio_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 channels with the best like ratio over their videos' latest rows."""
    return _chan.like_ratio_per_channel(typed_feed(spark, tables_dir))


def channel_weekly_view_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and week, videos that gained views and the summed gain."""
    return _chan.channel_weekly_view_gain(typed_feed(spark, tables_dir))


def weekly_channel_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 channels that gained most views in each week, with their earlier positions."""
    return _chan.weekly_channel_chart(typed_feed(spark, tables_dir))


def channel_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the channels that first trended in a month, how many trended again in each later month."""
    return _chan.channel_cohort_retention(typed_feed(spark, tables_dir))


def promoted_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web sites that descriptions link to, with the videos, channels and views behind each."""
    return _sites.promoted_sites(typed_feed(spark, tables_dir))


def category_weekly_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's weekly share of video days and its change from the week before."""
    return _cat.category_weekly_share_trend(typed_feed(spark, tables_dir), names(spark, tables_dir))


def category_daily_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and category, distinct videos and their summed views."""
    return _cat.category_daily_trending(typed_feed(spark, tables_dir), names(spark, tables_dir))


def category_share_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30-day period, each category's share of video days."""
    return _cat.category_share_per_period(typed_feed(spark, tables_dir), names(spark, tables_dir))


def videos_with_category_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos filed under more than one category value."""
    return _cat.videos_with_category_changes(typed_feed(spark, tables_dir))


def unknown_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed category ids missing from the category document, with their volume."""
    return _cat.unknown_category_report(typed_feed(spark, tables_dir), names(spark, tables_dir))


def category_title_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category titles that more than one id carries."""
    return _cat.category_title_conflicts(read_category_docs(spark, tables_dir))


def category_document_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems found in the category document, one row per kind and id."""
    return _cat.category_document_validation(read_category_docs(spark, tables_dir))


def engagement_rate_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, likes, dislikes and comments relative to views on latest rows."""
    return _cat.engagement_rate_per_category(typed_feed(spark, tables_dir), names(spark, tables_dir))


def disabled_features_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, shares of videos with comments or ratings disabled or removed."""
    return _cat.disabled_features_share(read_trend_snapshots(spark, tables_dir))


def time_to_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, days from publishing to a video's first trending day."""
    return _cat.time_to_trend(typed_feed(spark, tables_dir))


def publish_hour_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos per UTC hour of their publish time."""
    return _cat.publish_hour_histogram(typed_feed(spark, tables_dir))


def top_tags_per_period_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period, the 10 normalized tags on the most videos."""
    return _tags.top_tags_per_period_normalized(typed_feed(spark, tables_dir))


def tag_weekly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct videos per week and normalized tag."""
    return _tags.tag_weekly_usage(typed_feed(spark, tables_dir))


def rising_tags_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period, the 10 tags whose video count grew most since the previous period."""
    return _tags.rising_tags_per_period(typed_feed(spark, tables_dir))


def tag_cooccurrence_top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 tag pairs that appear together on the most videos."""
    return _tags.tag_cooccurrence_top_pairs(typed_feed(spark, tables_dir))


def validate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write typed valid rows and the quarantine as tables; return the quarantine."""
    from trendlens.session import new_work_dir

    out = new_work_dir(spark, "validated_feed")
    return _qual.write_validated(read_trend_snapshots(spark, tables_dir), f"{out}/valid", f"{out}/quarantine")


def feed_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: rows, nulls, values that fail typing, empty strings."""
    return _qual.feed_quality_summary(read_trend_snapshots(spark, tables_dir))


def dedupe_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw rows with their number of copies."""
    return _qual.dedupe_snapshots(read_trend_snapshots(spark, tables_dir))


def duplicate_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video days with two or more rows and whether their counters disagree."""
    return _qual.duplicate_day_report(read_trend_snapshots(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trending day, rows on time and late, with the worst delay."""
    return _qual.late_arrival_report(typed_feed(spark, tables_dir))


def _landings(raw: DataFrame) -> list[DataFrame]:
    """The feed in two landings: all days but the last on which rows landed, and that day."""
    last = raw.agg(F.max(F.date_trunc("day", "ingested_at"))).first()[0]
    on_last = F.coalesce(F.date_trunc("day", "ingested_at") == F.lit(last), F.lit(False))
    return [raw.where(~on_last), raw.where(on_last)]


def merge_daily_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into a fresh keyed table, the last landing day after all earlier ones."""
    from trendlens.session import new_work_dir

    table = new_work_dir(spark, "keyed_snapshots")
    for landed in _landings(read_trend_snapshots(spark, tables_dir)):
        merged = _qual.merge_batch(spark, table, landed)
    return merged


def purge_removed_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the feed, then erase removed videos from it and from its six reports; one row per erased video."""
    from trendlens.session import new_work_dir

    path, raw = new_work_dir(spark, "stored_feed"), read_trend_snapshots(spark, tables_dir)
    _removals.store_feed(spark, path, raw)
    return _removals.purge_removed_videos(spark, path, raw.schema, read_category_docs(spark, tables_dir))


def channel_rename_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every channel title that a rename led to, the longest chain of renames that ends in it."""
    return _renames.longest_rename_chains(_renames.channel_renames(typed_archive(spark, tables_dir)))


def feed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos, video days and peak views by every mix of week, category and channel, with all subtotals."""
    return _totals.feed_totals(typed_feed(spark, tables_dir))


def trending_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the chance that a video trends for more than a number of days."""
    return _runs.trending_survival(typed_feed(spark, tables_dir))


def fill_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily view series per video without holes."""
    return _runs.fill_daily_views(typed_feed(spark, tables_dir))


def strongest_rivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video, how many videos of its category trended while it did, and the strongest of them."""
    return _runs.strongest_rivals(typed_feed(spark, tables_dir))


def frequent_tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more tags that many videos carry together."""
    return _tag_sets.frequent_tag_sets(typed_feed(spark, tables_dir))


def report_changes(
    spark: SparkSession, tables_dir: str, old: str = "2026-05-01T00:00:00Z", new: str = "2026-06-01T00:00:00Z"
) -> DataFrame:
    """What changed in the six reports between the feed as it stood at one moment and at another."""
    feed = typed_feed(spark, tables_dir)
    editions = [feed.where(F.col("ingested_at") < F.lit(moment).cast("timestamp")) for moment in (old, new)]
    return _changes.report_changes(*editions, names(spark, tables_dir))


# ---- approximate answers


def daily_tag_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a small tag summary of each trending day, then list each period's leading tags from the summaries alone."""
    from trendlens.session import new_work_dir

    path = new_work_dir(spark, "tag-summaries")
    _tag_summaries.write_day_summaries(typed_feed(spark, tables_dir), path)
    return _tag_summaries.leading_tags_per_period(spark.read.parquet(path))


def approx_distinct_channels_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, estimated distinct channels and videos (HLL sketches)."""
    return _approx.approx_distinct_channels_per_day(typed_feed(spark, tables_dir))


def approx_distinct_videos_per_tag_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and normalized tag, estimated distinct videos (HLL sketches)."""
    return _approx.approx_distinct_videos_per_tag_period(typed_feed(spark, tables_dir))


def approx_view_quantiles_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, approximate median, p90 and p99 of videos' peak views."""
    return _approx.approx_view_quantiles_per_category(typed_feed(spark, tables_dir))


def approx_heavy_hitter_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags carried by at least half a percent of all videos."""
    return _approx.approx_heavy_hitter_tags(typed_feed(spark, tables_dir))


# ---- graphs


def channel_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel titles grouped through videos seen under both, however long the chain."""
    return _graphs.channel_identity_groups(typed_feed(spark, tables_dir))


def channel_tag_similarity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of channels whose tag vocabularies overlap by half or more."""
    return _graphs.channel_tag_similarity_components(typed_feed(spark, tables_dir))


def tag_cooccurrence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most central tags of the co-occurrence graph (weighted PageRank)."""
    return _graphs.tag_cooccurrence_rank(typed_feed(spark, tables_dir))


# ---- learned models


def predict_trending_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trending days predicted from each video's first snapshot."""
    return _models.predict_trending_days(typed_archive(spark, tables_dir))


def classify_category_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category predicted from each video's title, tags and description."""
    return _models.classify_category_from_text(typed_archive(spark, tables_dir), names(spark, tables_dir))


def forecast_next_day_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video day's forecast of the next trending day's views."""
    return _models.forecast_next_day_views(typed_feed(spark, tables_dir))


def video_growth_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's cluster by the shape of its view growth curve."""
    return _models.video_growth_clusters(typed_feed(spark, tables_dir))


# ---- streaming jobs, run over the snapshot table as it stands
#
# Each entry streams the table's files through the job (a restartable
# micro-batch query with an available-now trigger), runs it a second time
# to show that a restart reads nothing twice, and returns the job's result
# table. In production the same start_* functions read a landing folder.


def _stream_twice(spark: SparkSession, tables_dir: str, name: str, start, table: str = "trend_snapshots") -> str:
    from trendlens.session import new_work_dir

    out = new_work_dir(spark, name)
    for _ in range(2):
        stream = feed_files_stream if table == "feed_files" else snapshot_stream
        run_until_caught_up(start(stream(spark, stored_table(tables_dir, table)), out))
    return out


def stream_ingest_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files streamed into the typed feed, each file exactly once."""
    out = _stream_twice(spark, tables_dir, "stream_ingest", _streams.start_ingest_feed_files, "feed_files")
    return _streams.read_ingested_feed(spark, out)


def stream_dedupe_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw rows, repeats dropped on the stream."""
    out = _stream_twice(spark, tables_dir, "stream_dedupe", _streams.start_dedupe_snapshots)
    return _streams.read_deduped(spark, out)


def stream_late_rows_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows quarantined on the stream as late or undated."""
    out = _stream_twice(spark, tables_dir, "stream_quarantine", _streams.start_late_rows_quarantine)
    return _streams.read_quarantine(spark, out)


def stream_first_trending_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per video from its first landed row."""
    out = _stream_twice(spark, tables_dir, "stream_alerts", _streams.start_first_trending_alerts)
    return _streams.read_alerts(spark, out)


def stream_video_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current-state row per video, upserted as rows stream in."""
    out = _stream_twice(spark, tables_dir, "stream_latest", _streams.start_video_latest_state)
    return _streams.read_video_latest_state(spark, out)


def stream_running_top_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 20 channels by summed peak views, republished after every batch."""
    out = _stream_twice(spark, tables_dir, "stream_top_channels", _streams.start_running_top_channels)
    return _streams.read_running_top_channels(spark, out)


def stream_daily_channel_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the table, then close the remaining days: the input is complete."""
    out = _stream_twice(spark, tables_dir, "stream_daily_channel", _streams.start_daily_channel_views)
    _streams.close_daily_channel_views(spark, out, final=True)
    return _streams.read_daily_channel_views(spark, out)


def stream_weekly_category_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the table, then close the remaining weeks: the input is complete."""
    dim = names(spark, tables_dir)
    out = _stream_twice(
        spark, tables_dir, "stream_weekly", lambda rows, o: _streams.start_weekly_category_gain(rows, dim, o)
    )
    _streams.close_weekly_category_gain(spark, dim, out, final=True)
    return _streams.read_weekly_category_gain(spark, out)


# ---- building blocks, each over the whole feed


def write_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the top channels document as JSON under a fresh folder and read it back."""
    from trendlens.plans.batch_reports import write_report_json as _write
    from trendlens.session import new_work_dir

    out = new_work_dir(spark, "report_json")
    _write(reports.top_channels_by_views_document(typed_feed(spark, tables_dir)), out)
    return spark.read.json(out)


project_snapshots = _bb.project_snapshots
cast_counters = _bb.cast_counters
filter_min_views = _bb.filter_min_views
having_min_snapshots = _bb.having_min_snapshots
pack_struct = _bb.pack_struct
nested_field_access = _bb.nested_field_access
join_top_keys_to_detail = _bb.join_top_keys_to_detail
join_latest_with_history = _bb.join_latest_with_history
lookup_category_left = _bb.lookup_category_left
lookup_category_inner = _bb.lookup_category_inner
join_video_channels = _bb.join_video_channels
count_per_key = _bb.count_per_key
sum_per_key = _bb.sum_per_key
date_span_per_key = _bb.date_span_per_key
collect_per_key = _bb.collect_per_key
collect_document = _bb.collect_document
distinct_rows = _bb.distinct_rows
counter_gain_per_bucket = _bb.counter_gain_per_bucket
tumbling_day_buckets = _bb.tumbling_day_buckets
list_periods = _bb.list_periods
latest_row_per_key = _bb.latest_row_per_key
best_row_per_key = _bb.best_row_per_key
winner_per_period = _bb.winner_per_period
top_n_per_group = _bb.top_n_per_group
global_top_k = _bb.global_top_k
sort_by_period = _bb.sort_by_period
strip_tag_quotes = _bb.strip_tag_quotes
split_tags = _bb.split_tags
explode_tags = _bb.explode_tags
array_range = _bb.array_range
like_ratio = _bb.like_ratio
week_bounds = _bb.week_bounds
parse_trending_date = _bb.parse_trending_date_values
flatten_categories = load_category_dimension
zip_arrays = category_items_by_position
