import os
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from panelcast.sources import feeds


class FlakyTransport:
    """Fails twice, then answers; the body is made up for the test."""

    def __init__(self):
        self.calls = 0

    def __call__(self, request):
        self.calls += 1
        if self.calls <= 2:
            return 429, None
        return 200, '{"hourly": {"time": []}}'


def test_retry_with_backoff():
    waits = []
    request = {"station_id": 7, "feed": "weather", "window_start": date(2024, 3, 1), "window_end": date(2024, 3, 7)}
    clock = iter(datetime(2024, 3, 1, 0, i, tzinfo=timezone.utc) for i in range(10))
    out = feeds.fetch_with_retry(request, FlakyTransport(), sleep=waits.append, clock=lambda: next(clock))
    assert [r["status"] for r in out] == [429, 429, 200]
    assert [r["attempt"] for r in out] == [1, 2, 3]
    assert waits == [2.0, 4.0]


def test_gives_up_after_max_attempts():
    waits = []
    request = {"station_id": 7, "feed": "weather", "window_start": date(2024, 3, 1), "window_end": date(2024, 3, 7)}
    out = feeds.fetch_with_retry(request, lambda r: (503, None), max_attempts=5, sleep=waits.append)
    assert len(out) == 5 and waits == [2.0, 4.0, 8.0, 16.0]


def test_request_table_and_params(spark):
    stations = spark.createDataFrame([(1, 10.0, 106.0, None)], "station_id long, lat double, lon double, tz string")
    reqs = feeds.request_table(stations, date(2024, 3, 1), date(2024, 4, 30)).collect()
    windows = sorted({(r.window_start, r.window_end) for r in reqs})
    assert len(reqs) == 2 * len(windows) and windows[0] == (date(2024, 3, 1), date(2024, 3, 7))
    assert windows[-1] == (date(2024, 4, 26), date(2024, 4, 30))
    params = feeds.request_params(next(r.asDict() for r in reqs if r.feed == "weather"))
    assert params["wind_speed_unit"] == "ms" and params["timezone"] == "Asia/Ho_Chi_Minh"
    assert params["hourly"].split(",")[0] == "temperature_2m"


def test_fetch_on_executors(spark):
    stations = spark.createDataFrame([(1, 10.0, 106.0, "UTC"), (2, 11.0, 107.0, "UTC")], "station_id long, lat double, lon double, tz string")
    reqs = feeds.request_table(stations, date(2024, 3, 1), date(2024, 3, 10))
    out = feeds.fetch_feeds(reqs, lambda r: (200, '{"hourly": {"time": []}}'), sleep=lambda s: None).collect()
    assert len(out) == 2 * 2 * 2 and {r.status for r in out} == {200}
    assert len({r.payload_id for r in out}) == len(out)


def test_landed_attempts_are_fetched_once(spark, scratch_dir):
    calls = os.path.join(scratch_dir, "calls")
    os.makedirs(calls)

    def transport(request):
        """Notes each call as a file; station 2 fails until the file ``mended`` is there."""
        open(os.path.join(calls, uuid.uuid4().hex), "w").close()
        failed = request["station_id"] == 2 and not os.path.exists(os.path.join(scratch_dir, "mended"))
        return (503, None) if failed else (200, '{"hourly": {"time": []}}')

    stations = spark.createDataFrame([(i, 10.0, 106.0, "UTC") for i in range(1, 5)], "station_id long, lat double, lon double, tz string")
    requests = feeds.request_table(stations, date(2024, 3, 1), date(2024, 3, 10))
    options = {"max_attempts": 2, "sleep": lambda s: None, "tasks": 4, "per_round": 6}
    landed = feeds.land_feeds(requests, transport, scratch_dir + "/landed", **options)
    assert landed.count() == landed.count() == 3 * 4 + 4 * 2 == len(os.listdir(calls))
    open(os.path.join(scratch_dir, "mended"), "w").close()
    again = feeds.land_feeds(requests, transport, scratch_dir + "/landed", **options)
    assert again.count() == 20 + 4 == len(os.listdir(calls))
    assert again.filter("status = 200").select(*feeds.REQUEST_KEY).distinct().count() == 16


def test_requests_spread_over_tasks(spark):
    stations = spark.createDataFrame([(i, 10.0, 106.0, "UTC") for i in range(50)], "station_id long, lat double, lon double, tz string").coalesce(1)
    fetched = feeds.fetch_feeds(feeds.request_table(stations, date(2024, 3, 1), date(2024, 3, 7)), lambda r: (200, None), tasks=5)
    sizes = [r["count"] for r in fetched.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 5 and sum(sizes) == 100
