"""CSV deliveries with changing columns and broken lines. All lines are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
from pathlib import Path

from orderlake import schemas
from orderlake.sources.deliveries import load_deliveries
from tests.oracle import rows_of

COLUMNS = schemas.ORDER_EVENTS.fieldNames()
ODD = ["  spaces ", "a,b", 'say "so"', '"', "two\nlines", "cr\rlf\r\nend", "\ttab\t", "é ß 漢 🙂", "\\", 'x\\"y', "#1", "NULL", " "]


def deliver(root: str, name: str, columns: list[str], rows: list[dict], tail: str = "") -> None:
    folder = Path(root, name)
    folder.mkdir(parents=True, exist_ok=True)
    with open(folder / f"{len(list(folder.iterdir()))}.csv", "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(columns)
        out.writerows([row.get(c, "") for c in columns] for row in rows)
        f.write(tail)


def row(k: int, status: str) -> dict:
    return {"order_id": f"O{k}", "store_id": "S", "customer_id": "C", "event_seq": k, "event_ts": "", "op": "u",
            "order_status": status, "ingest_ts": "2024-01-01T00:15:00.000000Z", "till_id": "T"}


def expected(k: int, status: str, customer: str | None = "C") -> tuple:
    return (f"O{k}", "S", customer, k, None, "u", status or None, dt.datetime(2024, 1, 1, 0, 15))


def test_values_survive_moved_new_and_missing_columns(spark, scratch):
    root = f"{scratch}/in"
    deliver(root, "one", COLUMNS, [row(k, v) for k, v in enumerate(ODD)], "O77,S\n")
    deliver(root, "one", COLUMNS, [row(50, "")])
    deliver(root, "two", [*COLUMNS[::-1], "till_id"], [row(100 + k, v) for k, v in enumerate(ODD)], "2024-01-01,late\n")
    deliver(root, "three", [c for c in COLUMNS if c != "customer_id"], [row(200, "x")], "O78,S,many,,u,x,2024-01-01T00:00:00Z\nO79,S,1,,u,x,y,z,z\n")
    loaded = load_deliveries(spark, root, schemas.ORDER_EVENTS, f"{scratch}/out")
    want = [expected(k, v) for k, v in enumerate(ODD)] + [expected(50, "")] + [expected(100 + k, v) for k, v in enumerate(ODD)]
    found = {r[0]: r for r in rows_of(loaded.rows)}
    assert found == {r[0]: r for r in [*want, expected(200, "x", None)]}
    assert loaded.rows.count() == len(want) + 1
    broken = rows_of(loaded.broken)
    assert sorted(r[0] for r in broken) == ["one", "three", "three", "two"]
    assert ("one", "O77,S") in [(d, line.strip()) for d, line in broken]
    assert sorted(rows_of(loaded.changed_columns)) == [("three", (), ("customer_id",)), ("two", ("till_id",), ())]
