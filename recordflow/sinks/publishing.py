"""Write multiple outputs so that one failed write doesn't block the others."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from recordflow.errors import PublishError, summarise_error
from recordflow.functions.columns import column
from recordflow.sinks.base import SaveMode, Sink
from recordflow.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteOutcome:
    """The result of one write: a row count on success or an error on failure."""

    table: str
    sink_kind: str
    row_count: int | None = None
    error: Exception | None = None

    @property
    def saved(self) -> bool:
        return self.error is None


@dataclass
class Publication:
    """Tracks a job's writes. Failures are logged and recorded without stopping later writes."""

    outcomes: list[WriteOutcome] = field(default_factory=list)

    def write(
        self,
        name: str,
        df: DataFrame,
        sinks: Sequence[Sink],
        *,
        mode: SaveMode = "replace",
        csv_order: Sequence[str] = (),
    ) -> list[WriteOutcome]:
        """Save ``df`` to each sink. Only CSV preserves row order, so only CSV output is sorted.

        After a non-append warehouse write, later sinks read from that table instead of
        recomputing ``df``.
        """
        outcomes = []
        for sink in sinks:
            sort_cols = [column(key) for key in csv_order] if sink.kind == "csv" else []
            try:
                row_count = sink.save(
                    name, df.sort(*sort_cols) if sort_cols else df, mode
                )
            except Exception as error:
                log.error(
                    "could not save %s to %s: %s",
                    name,
                    sink.kind,
                    summarise_error(error),
                )
                outcomes.append(WriteOutcome(name, sink.kind, error=error))
                continue
            log.info("saved %d rows of %s to %s", row_count, name, sink.kind)
            outcomes.append(WriteOutcome(name, sink.kind, row_count))
            if isinstance(sink, Warehouse) and mode != "append":
                df = sink.load(name)
        self.outcomes.extend(outcomes)
        return outcomes

    def raise_for_failures(self) -> None:
        """Raise :class:`PublishError` if any write failed."""
        failed = [outcome for outcome in self.outcomes if not outcome.saved]
        if failed:
            details = "; ".join(
                f"{o.table} to {o.sink_kind}: {summarise_error(o.error)}"
                for o in failed
            )
            raise PublishError(f"could not save {details}") from failed[0].error


def select_sinks(
    table_sink: Sink | None, csv_sink: Sink | None, only: str | None = None
) -> list[Sink]:
    """Return the table sink for ``only="sql"``, the CSV sink for ``"csv"``, or both by default."""
    sinks_by_kind = {"sql": table_sink, "csv": csv_sink}
    if only is not None and only not in sinks_by_kind:
        raise ValueError(f"only must be 'sql', 'csv' or None, not {only!r}")
    selected_kinds = [only] if only else list(sinks_by_kind)
    if missing_kinds := [
        kind for kind in selected_kinds if sinks_by_kind[kind] is None
    ]:
        raise ValueError(f"no target was given for {' and '.join(missing_kinds)}")
    return [sinks_by_kind[kind] for kind in selected_kinds]
