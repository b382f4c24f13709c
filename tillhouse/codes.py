"""Source system codes and their display labels in the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column

from tillhouse.functions.values import ColumnOrName, translate

UNKNOWN_KEY = -1
UNKNOWN_CODE = "unknown"

# Placeholder labels for missing dimension members.
UNKNOWN_LABEL = "Desconocido"
UNKNOWN_PROVINCE = "Desconocida"
ANONYMOUS_CUSTOMER = "Anónimo"
ONLINE_STORE = "Tienda online (sin tienda física)"

# Labels for each dimension's rollup (total) member.
ALL_TIME = "Todo"
ALL_TIME_LABEL = "Todo el período"
ALL_MEMBERS = "Todos"
ALL_PROVINCES = "Todas"
TOTALS = {
    "period": ALL_TIME,
    "channel": ALL_MEMBERS,
    "province": ALL_PROVINCES,
    "payment_method": ALL_MEMBERS,
}

# Names of the two web session breakdowns.
BY_SOURCE = "Origen"
BY_DEVICE = "Dispositivo"

# Month and weekday names, starting with January and Monday.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
DAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")

# Country attributes and the ISO 3166-2 codes that identify provinces on maps.
COUNTRY_NAME = "Argentina"
COUNTRY_CODE = "AR"
CURRENCY_CODE = "ARS"
PROVINCE_ISO_CODES = {"BA": "AR-B", "CBA": "AR-X", "SF": "AR-S", "MZA": "AR-M"}

# Statuses that have no dimension table.
ACTIVITY_STATUSES = {"A": "Activo", "I": "Inactivo"}
PAYMENT_STATUSES = ("PENDING", "PAID", "FAILED", "REFUNDED")
SHIPMENT_STATUSES = ("READY", "SHIPPED", "DELIVERED", "CANCELLED")


class Member(NamedTuple):
    key: int
    code: str
    label: str


@dataclass(frozen=True)
class CodeList:
    """A static list of codes and labels. Surrogate keys start at 1 and follow the given order.

    Fact tables derive their keys from column expressions, so resolving a code never needs a lookup join.
    """

    labels: Mapping[str, str]
    has_unknown: bool = False

    @property
    def codes(self) -> tuple[str, ...]:
        return tuple(self.labels)

    @property
    def members(self) -> list[Member]:
        known_members = [
            Member(key, *entry)
            for key, entry in enumerate(self.labels.items(), start=1)
        ]
        return (
            [*known_members, Member(UNKNOWN_KEY, UNKNOWN_CODE, UNKNOWN_LABEL)]
            if self.has_unknown
            else known_members
        )

    def key(self, code: ColumnOrName) -> Column:
        """Map a code to its key by exact match. Unmatched codes get ``UNKNOWN_KEY`` if ``has_unknown``, else null."""
        keys_by_code = {code: key for key, code in enumerate(self.labels, start=1)}
        return translate(code, keys_by_code, UNKNOWN_KEY if self.has_unknown else None)

    def code(self, key: ColumnOrName) -> Column:
        return translate(key, {member.key: member.code for member in self.members})

    def label(self, key: ColumnOrName) -> Column:
        return translate(key, {member.key: member.label for member in self.members})


# Source tables reference channels by key.
ONLINE, OFFLINE = 1, 2

# Codes and display labels for each dimension, in key order.
CHANNELS = CodeList({"ONLINE": "Tienda online", "OFFLINE": "Tiendas físicas"})
ORDER_STATUSES = CodeList(
    {
        "CREATED": "Creado, sin pagar",
        "PAID": "Pagado, sin entregar",
        "FULFILLED": "Entregado",
        "CANCELLED": "Cancelado",
        "REFUNDED": "Entregado y reembolsado",
    }
)
PAYMENT_METHODS = CodeList(
    {
        "CASH": "Efectivo",
        "CARD": "Tarjeta",
        "TRANSFER": "Transferencia",
        "GATEWAY": "Pasarela de pago (Mercado Pago)",
    }
)
TRAFFIC_SOURCES = CodeList(
    {
        "ads": "Publicidad en redes",
        "direct": "Directo (incl. newsletter)",
        "referral": "Referidos (incl. newsletter)",
        "organic": "Buscadores",
    },
    has_unknown=True,
)
PAID_TRAFFIC_SOURCES = ("ads",)
DEVICES = CodeList(
    {"desktop": "Computadora", "mobile": "Celular", "tablet": "Tablet"},
    has_unknown=True,
)

# Net Promoter Score (NPS) groups and the minimum scores for promoters and passives.
PROMOTER = "Promotor"
PASSIVE = "Pasivo"
DETRACTOR = "Detractor"
PROMOTER_FROM, PASSIVE_FROM = 9, 7
LOWEST_SCORE, HIGHEST_SCORE = 0, 10
