"""JSON news responses read into news items, and the partitioned feature sink."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd

from panelcast.operators import ingest
from panelcast.sources import read_news_responses, write_features

UTC = dt.timezone.utc


def _land(folder, name, items, fetched: dt.datetime):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        json.dump(items, fh)
    ts = fetched.replace(tzinfo=UTC).timestamp()
    os.utime(path, (ts, ts))


def test_news_responses_feed_news_cleaning(spark, tmp_path):
    folder = str(tmp_path / "responses")
    os.makedirs(folder)
    t0 = int(dt.datetime(2023, 12, 27, 14, 30, tzinfo=UTC).timestamp())
    # Made-up API responses for the test, including a re-fetch that edits a headline,
    # an item without a headline key, one without an id and an empty response.
    _land(folder, "a.json", [
        {"id": 1, "related": "aaa ", "datetime": t0, "headline": "Old text", "source": "S",
         "category": "company", "summary": "s", "url": "u1"},
        {"id": 2, "related": "AAA", "datetime": t0 + 60, "source": "S", "url": "u2"},
        {"related": "AAA", "datetime": t0, "headline": "no id"},
    ], dt.datetime(2023, 12, 27, 15, 0))
    _land(folder, "b.json", [
        {"id": 1, "related": "AAA", "datetime": t0, "headline": "New text", "source": "S",
         "category": "company", "summary": "s", "url": "u1"},
    ], dt.datetime(2023, 12, 28, 9, 0))
    _land(folder, "c.json", [], dt.datetime(2023, 12, 28, 10, 0))

    raw = read_news_responses(spark, folder)
    items = raw.toPandas().sort_values(["news_id", "fetched_at"]).reset_index(drop=True)
    assert items[~items["news_id"].isin([1, 2])]["headline"].tolist() == ["no id"]
    rows = items[items["news_id"].isin([1, 2])].reset_index(drop=True)
    assert rows["news_id"].tolist() == [1, 1, 2]
    assert rows["fetched_at"].tolist() == [pd.Timestamp("2023-12-27 15:00"),
                                           pd.Timestamp("2023-12-28 09:00"),
                                           pd.Timestamp("2023-12-27 15:00")]
    assert rows["published_at"].iloc[0] == pd.Timestamp("2023-12-27 14:30")

    clean = ingest.clean_news(raw).toPandas().sort_values("headline")
    assert clean[["symbol", "headline"]].values.tolist() == [["AAA", "New text"], ["AAA", "no id"]]
    assert set(clean["news_date"]) == {dt.date(2023, 12, 27)}
    quarantined = ingest.news_quarantine(raw).toPandas()
    assert quarantined[["news_id", "reason"]].values.tolist() == [[2, "missing_headline"]]


def test_news_times_ignore_the_session_time_zone_and_bad_json_is_reported(spark, tmp_path):
    t0 = int(dt.datetime(2023, 12, 28, 2, 0, tzinfo=UTC).timestamp())
    # Made-up responses for the test; the second is deliberately cut off.
    _land(str(tmp_path), "a.json", [{"id": 1, "related": "AAA", "datetime": t0, "headline": "Text"}],
          dt.datetime(2023, 12, 28, 3, 0))
    (tmp_path / "b.json").write_text('[{"id": 2, "related": "AAA", "headl')
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        rows = read_news_responses(spark, str(tmp_path)).toPandas().set_index("headline")
        assert rows.loc["Text", "published_at"] == pd.Timestamp("2023-12-28 02:00")
        assert rows.loc["Text", "fetched_at"] == pd.Timestamp("2023-12-28 03:00")
        bad = ingest.news_quarantine(read_news_responses(spark, str(tmp_path)))
        assert bad.count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_write_features_round_trip(spark, tmp_path):
    pdf = pd.DataFrame({"symbol": ["AAA", "AAA", "BBB"],
                        "timestamp": pd.to_datetime(["2023-01-02", "2023-01-03", "2023-01-02"]),
                        "return_1d": [0.01, None, -0.02]})
    df = spark.createDataFrame(pdf)
    for fmt in ("parquet", "csv"):
        path = str(tmp_path / f"features_{fmt}")
        write_features(df, path, fmt=fmt)
        parts = sorted(n for n in os.listdir(path) if n.startswith("symbol="))
        assert parts == ["symbol=AAA", "symbol=BBB"]
        reader = spark.read.option("header", "true") if fmt == "csv" else spark.read
        back = reader.format(fmt).load(path).toPandas()
        back["return_1d"] = back["return_1d"].astype(float)
        back = back.sort_values(["symbol", "return_1d"], na_position="last")
        assert back["symbol"].tolist() == ["AAA", "AAA", "BBB"]
        assert back["return_1d"].isna().tolist() == [False, True, False]
        assert sorted(back["return_1d"].dropna().tolist()) == [-0.02, 0.01]
