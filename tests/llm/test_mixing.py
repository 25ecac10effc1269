"""Source mixing against plain apportionment, and the documents it returns."""

from __future__ import annotations

import heapq
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.conftest import ODD_DOCUMENTS
from tidemark.llm.mixing import apportion, per_row, plan_mix, row_hash, take_mix


def test_apportionment_gives_each_seat_to_the_highest_quotient(spark):
    rng = random.Random(5)
    for parties, seats in ((1, 7), (5, 0), (12, 40), (40, 13), (3, 500)):
        votes = [rng.choice([0.0, 1.0, 10.0, 1000.0]) * rng.random() + 0.001 for _ in range(parties)]
        given, queue = Counter(), [(-v, i) for i, v in enumerate(votes)]
        heapq.heapify(queue)
        for _ in range(seats):
            _, i = heapq.heappop(queue)
            given[i] += 1
            heapq.heappush(queue, (-votes[i] / (2 * given[i] + 1), i))
        rows = spark.createDataFrame([(None if i == 0 else str(i), i, v) for i, v in enumerate(votes)],
                                     "source string, shard bigint, votes double")
        found = {r.shard: r.seats for r in apportion(rows, F.lit(seats)).collect()}
        assert found == {i: given[i] for i in range(parties)}


def test_mix_of_odd_rows_in_small_shards(documents):
    plan = plan_mix(documents, F.col("place") + 1, ratio=1.5, block_words=4, shard_items=2)
    rows = per_row(plan).collect()
    assert len(rows) == len(ODD_DOCUMENTS)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 12 for s in sizes)
    again = plan_mix(documents.repartition(3), F.col("place") + 1, ratio=1.5, block_words=4, shard_items=2)
    assert sorted(map(str, per_row(again).collect())) == sorted(map(str, rows))


def test_taken_documents_hold_the_planned_words(documents):
    plan = plan_mix(documents, F.lit(1), ratio=1.5, block_words=4, shard_items=2)
    planned = Counter()
    for r in per_row(plan).collect():
        planned[r.id] += r.taken
    taken = take_mix(documents, plan)
    found = Counter()
    for r in taken.collect():
        found[r.doc_id] += len(r.text.encode().split())
    assert taken.columns == documents.columns and +found == +planned


def test_taken_documents_keep_columns_named_like_the_plans(documents):
    names = ["size", "taken", "rows", "row_hash", "copies", "target"]
    table = documents.withColumns({name: F.lit(i) for i, name in enumerate(names)}) \
        .withColumn("notes", F.create_map(F.lit("source"), F.col("source")))
    taken = take_mix(table, plan_mix(table, F.lit(1), block_words=4, shard_items=2))
    rows = taken.collect()
    assert taken.columns == table.columns and rows
    assert all([r[name] for name in names] == list(range(6)) and r.notes == {"source": r.source} for r in rows)


def test_mix_of_an_empty_table_and_of_texts_without_words(spark, documents):
    assert plan_mix(documents.limit(0), F.lit(1)).collect() == []
    blank = documents.where("doc_id in (3, 4, 5)")
    assert [r.taken for r in per_row(plan_mix(blank, F.lit(1))).collect()] == [0, 0, 0]
    assert blank.select(row_hash(blank)).distinct().count() == 3
