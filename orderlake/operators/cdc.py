"""Change-log compaction as a mergeable state.

A change log holds several full row images per key. Its current state per key is two
independent parts:

* ``latest``: the greatest change by a total order (sequence number first), carried
  as a struct with the whole raw row, so ties and redeliveries resolve the same way
  on every run;
* ``first_create``: the earliest readable time among the key's create rows.

Both parts merge with ``max`` and ``min``, which are associative, commutative and
idempotent. Compacting a whole log, upserting a batch into stored state, replaying
loads in any order and re-applying a batch therefore all reduce to the same
``merge_states``, and give the same answer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChangeLogSpec:
    """Column roles of a change log.

    ``tie_break`` columns decide between rows sharing the highest sequence number
    (after "a delete wins" and "the later ingestion wins"), compared as strings with
    NULL lowest. ``payload`` lists every raw column the latest row must carry.
    """

    key: str
    seq: str
    op: str
    ingest: str
    time: str
    delete_op: str = "d"
    create_op: str = "c"
    tie_break: Sequence[str] = ()
    payload: Sequence[str] = field(default_factory=tuple)

    def latest_fields(self) -> list[str]:
        """Field order of the ``latest`` struct: its comparison order."""
        lead = [self.seq, "_is_delete", self.ingest, *self.tie_break]
        rest = [c for c in self.payload if c not in lead]
        return lead + rest


def event_states(
    events: DataFrame,
    spec: ChangeLogSpec,
    parse_time,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One partial state per change row: (key, latest, first_create, *extra).

    ``parse_time`` turns the raw time column into a timestamp (NULL when unreadable).
    ``extra`` adds per-row values that :func:`merge_states` reduces with ``max``.
    """
    fields = []
    for name in spec.latest_fields():
        if name == "_is_delete":
            fields.append(F.coalesce(F.col(spec.op) == spec.delete_op, F.lit(False)).alias(name))
        else:
            fields.append(F.col(name).alias(name))
    first_create = F.when(F.col(spec.op) == spec.create_op, parse_time(F.col(spec.time)))
    return events.select(
        F.col(spec.key),
        F.struct(*fields).alias("latest"),
        first_create.alias("first_create"),
        *[c.alias(n) for n, c in (extra or {}).items()],
    )


def merge_states(
    states: DataFrame,
    spec: ChangeLogSpec,
    *,
    by: Sequence[str] = (),
    extra_max: Sequence[str] = (),
) -> DataFrame:
    """Merge partial states per key: greatest ``latest``, earliest ``first_create``.

    Spark plans this as a partial aggregate before the shuffle on the key and a final
    aggregate after it, so repeated rows and hot keys are combined map-side. ``by``
    adds grouping columns (a finer state that merges again later); ``extra_max``
    columns merge with ``max``.
    """
    return states.groupBy(spec.key, *by).agg(
        F.max("latest").alias("latest"),
        F.min("first_create").alias("first_create"),
        *[F.max(c).alias(c) for c in extra_max],
    )


def compact(events: DataFrame, spec: ChangeLogSpec, parse_time) -> DataFrame:
    """Current state of every key of a change log."""
    return merge_states(event_states(events, spec, parse_time), spec)


def latest_col(name: str) -> Column:
    """A raw column of the latest change."""
    return F.col("latest")[name]
