"""Distributed operators the analyses build on: ranks, arg-max, anti joins, graph iterations, sketches."""

from feedlens.operators import graph
from feedlens.operators.lineage import CheckpointDirMissing, checkpoint_dir, cut, scratch_dir
from feedlens.operators.sketches import heavy_hitters
from feedlens.operators.relational import count_rows, dense_rank_by, join_in_parts, not_in, position_in_group, position_overall, rank_by, rows_at_max, tasks_for

__all__ = [
    "CheckpointDirMissing",
    "checkpoint_dir",
    "count_rows",
    "cut",
    "dense_rank_by",
    "graph",
    "heavy_hitters",
    "join_in_parts",
    "not_in",
    "position_in_group",
    "position_overall",
    "rank_by",
    "rows_at_max",
    "scratch_dir",
    "tasks_for",
]
