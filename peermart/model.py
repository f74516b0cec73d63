"""Metric and header definitions for the published sheets, and the data mart schema."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Metric:
    """A published metric: its column name, source sheet label and data type in the mart."""

    name: str
    label: str
    precision: int
    scale: int

    @property
    def sql_type(self) -> str:
        return f"decimal({self.precision},{self.scale})"

    @property
    def comment(self) -> str:
        return f"Published as: {self.label}"


# The twelve metrics. Labels match the source sheets exactly.
METRICS = (
    Metric("performance_index", "Indicador de Desempenho no Atendimento (IDA)", 10, 4),
    Metric("complaint_index", "Índice de Reclamações", 10, 4),
    Metric("active_lines", "Quantidade de acessos em serviço", 15, 0),
    Metric("reopened", "Quantidade de reabertas", 15, 0),
    Metric("complaints", "Quantidade de reclamações", 15, 0),
    Metric("complaints_in_period", "Quantidade de reclamações no Período", 15, 0),
    Metric("answered", "Quantidade de Respondidas", 15, 0),
    Metric("answered_5d", "Quantidade de Sol. Respondidas em até 5 dias", 15, 0),
    Metric("answered_in_period", "Quantidade de Sol. Respondidas no Período", 15, 0),
    Metric("reopen_rate", "Taxa de Reabertas", 10, 4),
    Metric("answered_5d_rate", "Taxa de Respondidas em 5 dias Úteis", 10, 4),
    Metric("answered_in_period_rate", "Taxa de Respondidas no Período", 10, 4),
)
METRIC_NAMES = tuple(metric.name for metric in METRICS)
HEADLINE_METRIC = "performance_index"
REPORT_METRIC = "answered_5d_rate"

# Headers of the two identifier columns in a published sheet.
GROUP_HEADER = "GRUPO ECONÔMICO"
LABEL_HEADER = "VARIÁVEL"


@dataclass(frozen=True)
class Layout:
    """A publisher's identifier headers and the number of title rows above a workbook's header."""

    group_header: str = GROUP_HEADER
    label_header: str = LABEL_HEADER
    preamble_rows: int = 8


STANDARD_LAYOUT = Layout()

# The supported service codes in load order: mobile, fixed line, broadband.
SERVICE_CODES = ("SMP", "STFC", "SCM")

# The national groups that get a column in the peer report.
PEERS = (
    "ZUMARVA",
    "KELVOTE",
    "BRAVONEL",
    "TIRUVAX",
    "OQUIRENA",
    "NUVELTO",
    "JASPENOR",
    "DORVIXA",
)

MAX_SERVICE_LENGTH = 50
MAX_GROUP_LENGTH = 100

# Slice keys identify the data covered by one delivery; grain keys identify one fact row.
SLICE_KEYS = ("month_id", "service_id", "area_id")
GRAIN_KEYS = ("month_id", "service_id", "group_id", "area_id")


@dataclass(frozen=True)
class RateRule:
    """A percentage that should equal ``100 * numerator / denominator``."""

    rate: str
    numerator: str
    denominator: str


RATE_RULES = (
    RateRule("reopen_rate", "reopened", "complaints"),
    RateRule("answered_5d_rate", "answered_5d", "answered"),
    RateRule("answered_in_period_rate", "answered_in_period", "complaints_in_period"),
)


@dataclass(frozen=True, eq=False)
class Table:
    """A mart table definition. The first column is the primary key."""

    name: str
    comment: str
    types: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )


MONTHS = Table(
    "dim_month",
    "Calendar months for which figures were delivered.",
    {"month_id": "bigint", "year": "int", "month": "int", "period": "date"},
)
SERVICES = Table(
    "dim_service",
    "Telecom services on which groups report.",
    {"service_id": "bigint", "service": "string"},
)
GROUPS = Table(
    "dim_group",
    "Reporting groups, each spelled as first delivered.",
    {"group_id": "bigint", "group_name": "string"},
)
FACTS = Table(
    "fact_performance",
    "Customer-service figures per month, service, group and area, as published.",
    dict.fromkeys(("fact_id", *GRAIN_KEYS), "bigint")
    | {m.name: m.sql_type for m in METRICS},
)
DIMENSIONS = (MONTHS, SERVICES, GROUPS)
MART_TABLES = (*DIMENSIONS, FACTS)
REPORT_VIEW = "peer_change_report"

# Schema of the metrics before they are rounded to the mart's decimal types.
RAW_METRICS_SCHEMA = ", ".join(f"{name} double" for name in METRIC_NAMES)


class StarSchema(NamedTuple):
    """DataFrames for the four mart tables, in ``MART_TABLES`` order."""

    months: DataFrame
    services: DataFrame
    groups: DataFrame
    facts: DataFrame

    def rows(self, table: Table) -> DataFrame:
        return self[MART_TABLES.index(table)]
