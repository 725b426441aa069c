"""Which day a job takes as its run date."""

from datetime import UTC, datetime

from candlewick.session import resolve_as_of


def test_run_date_is_today_unless_named(spark, monkeypatch):
    assert resolve_as_of(spark, "2024-03-01") == "2024-03-01"
    assert resolve_as_of(spark, None) == "2025-01-01"
    fresh = spark.newSession()
    monkeypatch.delenv("CANDLEWICK_AS_OF", raising=False)
    assert resolve_as_of(fresh, None) == datetime.now(UTC).date().isoformat()
    monkeypatch.setenv("CANDLEWICK_AS_OF", "2023-05-06")
    assert resolve_as_of(fresh, None) == "2023-05-06"
