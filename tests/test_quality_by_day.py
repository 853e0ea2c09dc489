"""Quality reports from stored failures equal full ones, whatever has changed."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from agrolake.operators.quality import quality_report
from agrolake.plans.quality_by_day import changed_days, refresh_days, report
from agrolake.sources.lake import read_table

RUN = datetime(2025, 7, 1, 1, 30, tzinfo=timezone.utc)


def test_reports_follow_new_corrected_and_removed_rows(spark, odd, tmp_path):
    farm, market = (read_table(spark, odd, t).cache() for t in ("daily_farm_performance", "daily_market_prices"))
    path = str(tmp_path / "failures")
    busy = farm.where("date_obs is not null").groupBy("date_obs").count().orderBy(F.desc("count"), "date_obs").first()[0]
    today = date.fromordinal(busy.toordinal() + 1)

    def check(farm, market, days):
        refresh_days(farm, market, path, days)
        got, full = report(spark, path, RUN, today), quality_report(farm, market, RUN, today)
        assert [tuple(r) for r in got.collect()] == [tuple(r) for r in full.collect()]

    early = [t.where(F.col("created_at") <= F.lit(RUN)) for t in (farm, market)]
    check(*early, changed_days(*early, None))
    check(farm, market, changed_days(farm, market, RUN))
    # A day's prices are removed, then its farm rows too; rows without a date are put right.
    check(farm, market.where(~F.col("date_prix").eqNullSafe(F.lit(busy))), [busy])
    gone = [farm.where(~F.col("date_obs").eqNullSafe(F.lit(busy))), market.where("date_prix is not null")]
    check(gone[0].where("date_obs is not null"), gone[1].where(F.col("date_prix") != F.lit(busy)), [busy, None])


def test_only_the_named_days_are_stored(spark, odd, tmp_path):
    farm, market = (read_table(spark, odd, t) for t in ("daily_farm_performance", "daily_market_prices"))
    day = date(2025, 3, 1)
    refresh_days(farm, market, str(tmp_path / "failures"), [day])
    stored = spark.read.parquet(str(tmp_path / "failures"))
    assert stored.select("day").distinct().collect() == [(day,)] and stored.count() == 10
