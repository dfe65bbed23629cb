"""Test that processing a multi-source request queue is equivalent to running each request sequentially."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import count

from daicho.operators.ledger import find_orphan_files
from daicho.plans.queue import process_queue
from daicho.schemas import DELIVERIES, REQUESTS
from tests import plain
from tests.support import (
    address,
    make_archive,
    bag,
    make_delivery,
    create_df,
    capture_stages,
)


def test_masters_emptied_by_monthly_deltas_are_fully_reloaded(spark, tmp_path):
    rng = random.Random(3)
    archive_ids = count()
    start = datetime(2025, 9, 1)
    # Use only two keys so that deletes frequently empty the master tables.
    rows = [
        address("0010001", town, reading)
        for town in ("東町", "西町")
        for reading in ("ア", "ア", "イ")
    ]
    file_names = [
        "utf_ken_all.zip",
        *(
            f"utf_{kind}_{yymm}.zip"
            for yymm in ("2508", "2509")
            for kind in ("add", "del")
        ),
    ]
    deliveries = [
        make_delivery(
            next(archive_ids),
            name,
            make_archive(*rng.choices(rows, k=rng.randrange(4))),
            str(source),
            start + offset,
        )
        for source in range(30)
        for name in file_names
        for offset in (timedelta(rng.randrange(-9, 5)), timedelta(35))
    ]
    requests = [
        {
            "request_id": request_id,
            "source_system": str(rng.randrange(31)),
            "requested_at": start + timedelta(rng.randrange(60)),
            "force_full": rng.random() < 0.1,
            "yymm": rng.choice([None, None, None, "2508", "2509", "soon"]),
        }
        for request_id in range(200)
    ]
    outcomes, masters = plain.run_queue(requests, deliveries)
    unforced_ids = {row["request_id"] for row in requests if not row["force_full"]}
    full_load_counts = Counter(
        source
        for request_id, source, *details in outcomes
        if request_id in unforced_ids and details[:2] == ["full", None]
    )
    assert max(full_load_counts.values()) > 1

    result = process_queue(
        create_df(spark, REQUESTS, requests),
        create_df(spark, DELIVERIES, deliveries),
        str(tmp_path),
    )

    assert bag(result.outcomes.read()) == Counter(outcomes)
    assert bag(result.masters.read()) == Counter(
        (source, *row.address) for source in masters for row in masters[source]
    )
    statuses = [
        (request_id, "Failed" if failed_stage else "Succeeded")
        for request_id, _, _, failed_stage, *_ in outcomes
        if failed_stage != "month"
    ]
    assert bag(result.runs.read().select("run_id", "status")) == Counter(statuses)
    assert result.files.live.rows > len(statuses)
    assert find_orphan_files(result.files.read(), result.runs.read()).count() == 0


def test_snapshots_are_shuffled_only_on_write(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [address(f"{number:07d}", "東町") for number in range(20_000)]
    start = datetime(2025, 9, 1)
    deliveries = [
        make_delivery(1, "utf_ken_all.zip", make_archive(*rows[::2])),
        make_delivery(
            2, "utf_ken_all.zip", make_archive(*rows), delivered_at=start + timedelta(1)
        ),
        make_delivery(
            3,
            "utf_add_2508.zip",
            make_archive(address("0000001", "東町", "ア"), address("0000001", "西町")),
        ),
        make_delivery(4, "utf_del_2508.zip", make_archive(rows[2])),
    ]
    base_request = {"source_system": "north", "yymm": None}
    requests = [
        {
            **base_request,
            "request_id": day,
            "requested_at": start + timedelta(day),
            "force_full": day < 2,
        }
        for day in range(3)
    ]
    inputs = (
        create_df(spark, REQUESTS, requests),
        create_df(spark, DELIVERIES, deliveries),
    )
    results = []

    stages = capture_stages(
        spark, lambda: results.append(process_queue(*inputs, str(tmp_path)))
    )

    outcomes, masters = plain.run_queue(requests, deliveries)
    assert bag(results[0].outcomes.read()) == Counter(outcomes)
    assert bag(results[0].masters.read()) == Counter(
        ("north", *row.address) for row in masters["north"]
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * len(rows)


def test_changes_are_not_reshuffled_for_snapshot_merge(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Size the slices so that the "north" requests fit in one and the "south" requests span several.
    monkeypatch.setattr("daicho.operators.ordered.SLICE_BITS", 2)
    rows = [address(f"{number:07d}", "東町") for number in range(10_000)]
    start = datetime(2025, 10, 1)
    archives = [
        ("south", "utf_ken_all.zip", rows[:2] * 2),
        ("south", "utf_add_2508.zip", rows[:3]),
        ("south", "utf_del_2508.zip", []),
        ("south", "utf_add_2509.zip", []),
        ("south", "utf_del_2509.zip", rows[1:4]),
        ("north", "utf_ken_all.zip", rows[:2]),
        ("north", "utf_add_2508.zip", rows),
        ("north", "utf_del_2508.zip", rows[:1]),
    ]
    deliveries = [
        make_delivery(archive_id, name, make_archive(*archive_rows), source)
        for archive_id, (source, name, archive_rows) in enumerate(archives)
    ]
    months_by_source = {
        "north": [None, "2508", None],
        "south": [
            "2508",
            "2509",
            None,
            "2508",
            "2508",
            "2509",
            "2509",
            "2508",
            None,
            "2509",
            None,
            "2508",
        ],
    }
    request_params = [
        (source, yymm) for source, months in months_by_source.items() for yymm in months
    ]
    requests = [
        {
            "request_id": request_id,
            "source_system": source,
            "requested_at": start,
            "force_full": not yymm,
            "yymm": yymm,
        }
        for request_id, (source, yymm) in enumerate(request_params)
    ]
    inputs = (
        create_df(spark, REQUESTS, requests),
        create_df(spark, DELIVERIES, deliveries),
    )
    results = []

    stages = capture_stages(
        spark, lambda: results.append(process_queue(*inputs, str(tmp_path)))
    )

    outcomes, _ = plain.run_queue(requests, deliveries)
    assert not any(failed_stage for _, _, _, failed_stage, *_ in outcomes)
    assert bag(results[0].outcomes.read()) == Counter(outcomes)
    # Each change is shuffled four times: to join its request, then to build the delta, the key filter and its timeline.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 4.5 * len(rows)
