"""Fetching hourly feeds from a remote HTTP service, on the executors.

The request table (stations x feeds x date windows) is an ordinary DataFrame,
so requests spread over tasks like any other rows. Each request is retried
with exponential backoff inside its task; every attempt, failed or not, is
landed as a row shaped like the ``feed_payloads`` table, so validation and
quarantine downstream see exactly what the service returned.

The transport is injected: any picklable callable taking the request as a
dict (all columns of the request row plus ``url`` and ``params``) and
returning ``(status, body)``.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import date, datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.config import AIR_MEASURES, DEFAULT_TZ, KEY, WEATHER_MEASURES
from panelcast.sources.store import read_if_present

REQUEST_KEY = [KEY, "feed", "window_start", "window_end"]
FEEDS = {"weather": WEATHER_MEASURES, "air_quality": AIR_MEASURES}

ATTEMPTS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def request_table(stations: DataFrame, start: date, end: date, window_days: int = 7) -> DataFrame:
    """One request per station, feed and window of ``window_days`` local dates, the last shorter.

    ``stations`` has station_id, lat, lon and tz (null tz means the default zone).
    """
    n_days = (end - start).days + 1
    offsets = F.sequence(F.lit(0), F.lit(n_days - 1), F.lit(window_days))
    base = stations.select(
        KEY, "lat", "lon", F.coalesce(F.col("tz"), F.lit(DEFAULT_TZ)).alias("tz"), F.explode(offsets).alias("_o")
    )
    first = F.date_add(F.lit(start), F.col("_o"))
    last = F.least(F.date_add(F.lit(start), F.col("_o") + F.lit(window_days - 1)), F.lit(end))
    windows = base.select(KEY, "lat", "lon", "tz", first.alias("window_start"), last.alias("window_end"))
    return windows.select("*", F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"))


def request_params(row: dict) -> dict:
    """Query parameters of one request: position, dates, variables and zone."""
    params = {
        "latitude": row["lat"],
        "longitude": row["lon"],
        "start_date": str(row["window_start"]),
        "end_date": str(row["window_end"]),
        "hourly": ",".join(FEEDS[row["feed"]]),
        "timezone": row["tz"],
    }
    if row["feed"] == "weather":
        params["wind_speed_unit"] = "ms"
    return params


class HttpTransport:
    """GET ``endpoints[feed]?params`` with a timeout; returns (status, body)."""

    def __init__(self, endpoints: dict[str, str], timeout: float = 60.0):
        self.endpoints = dict(endpoints)
        self.timeout = timeout

    def __call__(self, request: dict) -> tuple[int, str | None]:
        url = self.endpoints[request["feed"]] + "?" + urllib.parse.urlencode(request["params"])
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace") if err.fp else None
        except (urllib.error.URLError, TimeoutError) as err:
            return 599, str(err)


def _payload_id(station_id: int, feed: str, window_start, attempt: int, requested_at: datetime) -> int:
    import xxhash

    key = f"{station_id}|{feed}|{window_start}|{attempt}|{requested_at.isoformat()}"
    return xxhash.xxh64_intdigest(key) & 0x7FFFFFFFFFFFFFFF


def fetch_with_retry(
    request: dict,
    transport: Callable[[dict], tuple[int, str | None]],
    max_attempts: int = 5,
    backoff: float = 2.0,
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
) -> list[dict]:
    """Attempt a request until it succeeds or ``max_attempts`` are spent.

    Waits ``backoff * 2**(k - 1)`` seconds after failed attempt k. Returns
    one record per attempt.
    """
    out = []
    for attempt in range(1, max_attempts + 1):
        at = clock()
        try:
            status, body = transport(request)
        except Exception as err:
            status, body = 599, str(err)
        out.append(
            {
                "payload_id": _payload_id(request[KEY], request["feed"], request["window_start"], attempt, at),
                "station_id": request[KEY],
                "feed": request["feed"],
                "window_start": request["window_start"],
                "window_end": request["window_end"],
                "requested_at": at,
                "attempt": attempt,
                "status": int(status),
                "body": body,
            }
        )
        if status == 200:
            break
        if attempt < max_attempts:
            sleep(backoff * 2 ** (attempt - 1))
    return out


def fetch_feeds(
    requests: DataFrame,
    transport: Callable[[dict], tuple[int, str | None]],
    max_attempts: int = 5,
    backoff: float = 2.0,
    sleep: Callable[[float], None] = time.sleep,
    tasks: int = 64,
) -> DataFrame:
    """Run every request on the executors: one row per attempt.

    The requests are dealt over ``tasks`` tasks; no more of them than the cluster
    has cores call the service at the same time. Extra columns of the request
    table travel with the request to the transport. Every action on the result
    calls the service again; ``land_feeds`` stores it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                rec["params"] = request_params(rec)
                rows += fetch_with_retry(rec, transport, max_attempts, backoff, sleep)
            frame = pd.DataFrame(rows, columns=[f.name for f in ATTEMPTS.fields])
            if not frame.empty:
                frame["requested_at"] = pd.to_datetime(frame["requested_at"], utc=True)
            yield frame

    return requests.repartition(tasks, *REQUEST_KEY).mapInPandas(run, ATTEMPTS)


def land_feeds(requests: DataFrame, transport: Callable[[dict], tuple[int, str | None]], folder: str, **options: object) -> DataFrame:
    """Fetch what has not been answered yet, land every attempt in ``folder`` and return all that has landed there.

    The service is called while landing and never by readers of the result. A
    request with a successful attempt in ``folder`` is not made again, so a
    later call retries only what failed or is new. Requests fall into rounds of
    ``per_round``, each landed before the next begins; a job that stops loses
    at most one round. ``options`` are those of ``fetch_feeds``.
    """
    spark = requests.sparkSession
    per_round = options.pop("per_round", 100_000)
    answered = read_if_present(spark, folder, ATTEMPTS).filter("status = 200").select(*REQUEST_KEY).distinct()
    open_requests = requests.join(answered, REQUEST_KEY, "left_anti").persist()
    rounds = -(-open_requests.count() // per_round)
    for number in range(rounds):
        due = open_requests.filter(F.pmod(F.xxhash64(*REQUEST_KEY), F.lit(rounds)) == number)
        fetch_feeds(due, transport, **options).write.mode("append").parquet(folder)
    open_requests.unpersist()
    return read_if_present(spark, folder, ATTEMPTS)
