"""Data Vault model definitions: hubs, links, satellites and their source.

Every table has `foreign_keys` and an `identity`, the columns that uniquely identify a row. Loads
detect new rows by `natural_key`, so a hash key collision never drops a row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from vaultloom.functions.keys import WIDE, KeyScheme
from vaultloom.functions.literals import text_literal, time_literal
from vaultloom.sources.delimited import RecordFormat
from vaultloom.sources.layouts import ByAge, Layout

LOAD_COLUMNS = {"load_dt": "timestamp_ntz", "load_src": "string"}
LOAD_SOURCE_WIDTH = 20

_RESERVED_COLUMNS = {*LOAD_COLUMNS, *ByAge.derived, "reason", "copies", "held_since"}


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class LoadStamp:
    """The load timestamp and record source shared by all rows written in a run."""

    load_dt: datetime = field(default_factory=_utc_now)
    load_src: str = "s3"

    def __post_init__(self) -> None:
        if len(self.load_src) > LOAD_SOURCE_WIDTH:
            raise ValueError(f"load_src is limited to {LOAD_SOURCE_WIDTH} characters")
        if self.load_dt.tzinfo is not None:
            raise ValueError("load_dt must not carry a time zone")

    @property
    def condition(self) -> str:
        """A SQL predicate matching the rows written with this stamp."""
        load_dt_sql = time_literal(self.load_dt)
        load_src_sql = text_literal(self.load_src)
        return f"load_dt = {load_dt_sql} AND load_src = {load_src_sql}"

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `load_dt` and `load_src`."""
        return df.selectExpr(
            "*",
            f"{time_literal(self.load_dt)} AS load_dt",
            f"{text_literal(self.load_src)} AS load_src",
        )


@dataclass(frozen=True, eq=False)
class Hub:
    """A hub table, with one row per business key.

    Keys are loaded only from source rows that meet the SQL `condition`. `earliest` maps each
    additional hub column to a source column, whose minimum over those rows is stored.
    """

    table: str
    key: str
    business_key: str
    condition: str | None = None
    earliest: Mapping[str, str] = field(default_factory=dict)

    @property
    def source_columns(self) -> list[str]:
        return [self.business_key]

    @property
    def identity(self) -> list[str]:
        return [self.key]

    @property
    def natural_key(self) -> list[str]:
        return [self.business_key]

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return []


@dataclass(frozen=True, eq=False)
class Role:
    """A link's reference to `hub`: source `column` holds the business key and `key` the hash key.

    An `optional` role may be null. The source row is then still valid but produces no link row.
    """

    hub: Hub
    column: str
    key: str
    optional: bool = False


@dataclass(frozen=True, eq=False)
class Link:
    """A link table, with one row per combination of hub keys found together in a source row."""

    table: str
    key: str
    roles: tuple[Role, ...]

    @property
    def source_columns(self) -> list[str]:
        return [role.column for role in self.roles]

    @property
    def role_keys(self) -> list[str]:
        return [role.key for role in self.roles]

    @property
    def identity(self) -> list[str]:
        return [self.key]

    @property
    def natural_key(self) -> list[str]:
        return self.role_keys

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [ForeignKey(role.key, role.hub) for role in self.roles]


@dataclass(frozen=True, eq=False)
class Satellite:
    """A satellite table, with one row per distinct payload of a hub or link row.

    `payload` maps satellite columns to source columns. `time` names the event time column.
    """

    table: str
    parent: Hub | Link
    payload: Mapping[str, str]
    time: str

    @property
    def key(self) -> str:
        return self.parent.key

    @property
    def identity(self) -> list[str]:
        return [self.key, *self.payload]

    @property
    def natural_key(self) -> list[str]:
        return self.identity

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [ForeignKey(self.key, self.parent)]


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key: `column` holds the hash key of a `parent` row."""

    column: str
    parent: Hub | Link


Entity = Hub | Link | Satellite


@dataclass(frozen=True)
class VaultModel:
    """The tables loaded from one source. Links may also reference hubs loaded by another model."""

    source: RecordFormat
    hubs: tuple[Hub, ...]
    links: tuple[Link, ...] = ()
    satellites: tuple[Satellite, ...] = ()
    keys: KeyScheme = WIDE

    def __post_init__(self) -> None:
        columns = set(self.source.columns)
        referenced = {
            column
            for entity in (*self.hubs, *self.links)
            for column in entity.source_columns
        }
        referenced.update(
            source_column
            for hub in self.hubs
            for source_column in hub.earliest.values()
        )
        referenced.update(
            source_column
            for satellite in self.satellites
            for source_column in satellite.payload.values()
        )
        if missing := referenced - columns:
            raise ValueError(f"{self.source.name} has no columns {sorted(missing)}")
        if reserved := columns & _RESERVED_COLUMNS:
            raise ValueError(
                f"a load needs the names {sorted(reserved)} for columns of its own"
            )

    @property
    def layers(self) -> list[tuple[Entity, ...]]:
        """Hubs, links and satellites. A table references only tables in earlier layers."""
        return [self.hubs, self.links, self.satellites]

    @property
    def entities(self) -> list[Entity]:
        """All tables, parents before children."""
        return [*self.hubs, *self.links, *self.satellites]

    def needs_lookup(self, role: Role) -> bool:
        """Return whether a source row can reference a key in this role without loading its hub row."""
        hub = role.hub
        return (
            hub not in self.hubs
            or bool(hub.condition)
            or role.column != hub.business_key
        )

    def column_types(self, entity: Entity) -> dict[str, str]:
        """Return a table's column names and SQL types, in schema order."""
        source_types = {
            source_field.name: source_field.type for source_field in self.source.fields
        }

        def get_key_type(column: str) -> str:
            return self.keys.for_ids(source_types[column]).sql_type

        key_entity = entity.parent if isinstance(entity, Satellite) else entity
        is_hub_key = isinstance(key_entity, Hub)
        types = {
            entity.key: (
                get_key_type(key_entity.business_key)
                if is_hub_key
                else self.keys.sql_type
            )
        }
        if isinstance(entity, Hub):
            column_mapping = {
                entity.business_key: entity.business_key,
                **entity.earliest,
            }
        elif isinstance(entity, Link):
            types.update({role.key: get_key_type(role.column) for role in entity.roles})
            column_mapping = {}
        else:
            column_mapping = entity.payload
        types.update(
            {
                column: source_types[source_column]
                for column, source_column in column_mapping.items()
            }
        )
        return {**types, **LOAD_COLUMNS}


def standard_layout(entity: Entity, as_of: date) -> Layout:
    """Return a layout with age-tiered partitions and time-sorted segments.

    Hubs and links use load time, and satellites use event time. A link is segmented by its first
    hub's key so that the two are co-located for joins.
    """
    time_column = entity.time if isinstance(entity, Satellite) else "load_dt"
    segment_key = entity.role_keys[0] if isinstance(entity, Link) else entity.key
    return Layout(
        ByAge(time_column, as_of), segment_by=segment_key, sort_by=time_column
    )


def flat_layout(entity: Entity, as_of: date) -> Layout:
    """Return an unpartitioned layout, written without a shuffle, for copies read in full."""
    return Layout()
