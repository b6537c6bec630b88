"""Earliest and latest dates of tasks that links tie together (critical path method).

A project's links form a graph without cycles, and a task's start follows from its longest path of links. Such paths
can be thousands of links long, so joining once per link is out of the question. A project comes from one file and fits
in a task: Spark deals the projects out, and each is walked once forward and once backward in the order of its links.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

#: What a link ties together: the finish (1) or start (0) of the predecessor, and that of its successor.
LINK_TYPES = {"PR_FS": (1, 0), "PR_SS": (0, 0), "PR_FF": (1, 1), "PR_SF": (0, 1)}


def earliest_and_latest(duration: np.ndarray, before: np.ndarray, after: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Earliest and latest start of each task, or None if links form a cycle.

    Task ``after[k]`` starts at least ``gap[k]`` after the start of task ``before[k]``. No task starts before 0, and at
    its latest none finishes after the earliest finish of all.
    """
    n = len(duration)
    order = np.argsort(before, kind="stable")
    first = np.searchsorted(before[order], np.arange(n + 1)).tolist()
    waiting = np.bincount(after, minlength=n).tolist()
    after, gap = after[order].tolist(), gap[order].tolist()
    start = [0.0] * n
    ready = [task for task in range(n) if not waiting[task]]
    for task in ready:  # grows as it is read
        for k in range(first[task], first[task + 1]):
            start[after[k]] = max(start[after[k]], start[task] + gap[k])
            waiting[after[k]] -= 1
            if not waiting[after[k]]:
                ready.append(after[k])
    if len(ready) < n:
        return None
    latest = (np.max(np.array(start) + duration, initial=0) - duration).tolist()
    for task in reversed(ready):
        for k in range(first[task], first[task + 1]):
            latest[task] = min(latest[task], latest[after[k]] - gap[k])
    return np.array(start), np.array(latest)


def critical_path(tasks: DataFrame, links: DataFrame, group: Sequence[str], tolerance: float = 0.001) -> DataFrame:
    """(group..., task_id, start, finish, float, critical, cyclic) for every task of every group.

    ``tasks`` has (group..., task_id, duration), with distinct, non-null task_ids in a group; ``links`` has (group...,
    pred_task_id, task_id, pred_type, lag). Links of other types or with tasks that aren't in ``tasks`` are ignored. A
    group whose links form a cycle gives a single row with ``cyclic`` true and nulls. float is how much later a task can
    start, its successors moving along, without delaying the last finish; a task is critical if it is zero.
    """
    keys = list(tasks.select(*group).schema)
    numbers = [StructField(name, DoubleType()) for name in ("start", "finish", "float")]
    schema = StructType([*keys, StructField("task_id", StringType()), *numbers, StructField("critical", BooleanType()), StructField("cyclic", BooleanType())])

    def walk(key: tuple, own: pa.Table, tied: pa.Table) -> pa.Table:
        if not own.num_rows:
            return _schema(own).empty_table()
        ids = own.column("task_id").combine_chunks()
        duration = own.column("duration").to_numpy()
        ends = [pc.index_in(tied.column(c), value_set=ids) for c in ("pred_task_id", "task_id")]
        usable = pc.and_(pc.and_(ends[0].is_valid(), ends[1].is_valid()), pc.is_in(tied.column("pred_type"), value_set=pa.array(list(LINK_TYPES))))
        before, after = (e.filter(usable).to_numpy().astype(np.int64) for e in ends)
        tied = tied.filter(usable)
        anchors = np.array([LINK_TYPES[t] for t in tied.column("pred_type").to_pylist()], float).reshape(-1, 2)
        found = earliest_and_latest(duration, before, after, tied.column("lag").to_numpy() + anchors[:, 0] * duration[before] - anchors[:, 1] * duration[after])
        if found is None:
            return pa.Table.from_pylist([{**{k.name: own.column(k.name)[0].as_py() for k in keys}, "cyclic": True}], _schema(own))
        start, latest = found
        spare = latest - start
        columns = [pa.array(x) for x in (start, start + duration, spare, np.abs(spare) <= tolerance, np.zeros(len(ids), bool))]
        return pa.Table.from_arrays([*(own.column(k.name) for k in keys), ids, *columns], _schema(own).names)

    def _schema(own: pa.Table) -> pa.Schema:
        return pa.schema([own.schema.field(k.name) for k in keys] + [("task_id", pa.string()), ("start", pa.float64()), ("finish", pa.float64()),
                                                                       ("float", pa.float64()), ("critical", pa.bool_()), ("cyclic", pa.bool_())])

    return tasks.groupBy(*group).cogroup(links.groupBy(*group)).applyInArrow(walk, schema)
