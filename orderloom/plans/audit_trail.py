"""Audit trail of refresh runs, with per-run statistics for every staged and warehouse table."""

from collections.abc import Sequence

from orderloom.sources.layers import Layer
from orderloom.sources.tables import create_small_dataframe
from orderloom.sources.versioned import VersionedTable

AUDIT_TRAIL_SCHEMA = "run_number int, table_name string, row_count bigint, row_change bigint, min_year int, max_year int"


def record_run(audit_trail: VersionedTable, layers: Sequence[Layer]) -> None:
    """Atomically append the layers' table statistics as a new run. No-op if no layer was written since the last run."""
    stamps = [layer.stamp() for layer in layers]
    last_run = (
        version.notes
        if (version := audit_trail.current())
        else {"run_number": 0, "stamps": None, "row_counts": {}}
    )
    if stamps == last_run["stamps"]:
        return
    table_stats = {
        name: stats
        for layer in layers
        for name, stats in (layer.figures() or {}).items()
    }
    run_number = last_run["run_number"] + 1
    previous_counts = last_run["row_counts"]
    rows = [
        (
            run_number,
            name,
            row_count,
            row_count - previous_counts[name] if name in previous_counts else None,
            *years,
        )
        for name, (row_count, *years) in table_stats.items()
    ]
    row_counts = {name: stats.row_count for name, stats in table_stats.items()}
    run_df = create_small_dataframe(
        audit_trail.spark, rows, AUDIT_TRAIL_SCHEMA
    ).coalesce(1)
    audit_trail.append(
        run_df, run_number=run_number, stamps=stamps, row_counts=row_counts
    )
