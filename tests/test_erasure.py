"""Erased clients leave no trace in any table, and nothing else changes."""

from __future__ import annotations

from tailwag.plans import artifacts, ingest
from tailwag.sources.tables import read_table


def test_erased_clients_are_gone(spark, odd_dir):
    owners = read_table(spark, odd_dir, "owners")
    requests = owners.where("crc32(user_id) % 5 = 0").select("user_id")
    report = {r.table_name: r for r in ingest.erase_clients(spark, odd_dir, requests.union(requests)).collect()}
    folder = artifacts.path(spark, odd_dir, "erased")
    asked = {r[0] for r in requests.collect()}
    before = {n: [r.asDict() for r in read_table(spark, odd_dir, n).collect()] for n in report}
    pets = {r["pet_id"] for r in before["pets"] if r["owner_id"] in asked}
    visits = {r["booking_id"] for r in before["bookings"] if r["client_id"] in asked}
    keep = {
        "owners": lambda r: r["user_id"] not in asked, "pets": lambda r: r["owner_id"] not in asked,
        "bookings": lambda r: r["client_id"] not in asked, "reviews": lambda r: r["client_id"] not in asked and r["booking_id"] not in visits,
        "gps_traces": lambda r: r["booking_id"] not in visits}
    for name, rows in before.items():
        want = [r | {"pet_id": None} if name == "bookings" and r["pet_id"] in pets else r for r in rows if keep[name](r)]
        got = [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
        assert sorted(map(str, got)) == sorted(map(str, want)), name
        assert (report[name].rows_before, report[name].rows_removed) == (len(rows), len(rows) - len(want))
        assert report[name].rows_changed == (sum(r["pet_id"] in pets for r in rows if keep[name](r)) if name == "bookings" else 0)
