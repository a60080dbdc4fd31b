"""Calendar attributes of a date, with Spanish names for the time dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case Spanish weekday names, Monday first (index = weekday(), 0 = Monday).
WEEKDAY_NAMES = ["lunes", "martes", "miércoles", "jueves", "viernes", "sábado", "domingo"]
# Lower-case Spanish month names, January first.
MONTH_NAMES = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]


def month_parts(d: Column) -> dict[str, Column]:
    """``anio`` and ``mes`` (both INT) of a date or timestamp."""
    return {"anio": F.year(d).cast("int"), "mes": F.month(d).cast("int")}


def calendar_columns(d: Column) -> dict[str, Column]:
    """All attribute columns of the time dimension for date column ``d``.

    ``weekday`` is 0 for Monday regardless of locale settings; the name
    arrays are literals, so the lookup is an ``element_at`` inside codegen.
    """
    wd = F.weekday(d)
    return {
        "anio": F.year(d).cast("int"),
        "mes": F.month(d).cast("int"),
        "dia": F.dayofmonth(d).cast("int"),
        "dia_semana": F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), wd + 1),
        "nombre_mes": F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(d)),
        "es_fin_de_semana": wd >= 5,
    }
