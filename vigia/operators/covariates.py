"""Climate covariates: one value per region-month, case weights and the weighted national climate.

The national climate of a month is the case-weighted sum of the climate of
the regions with most cases. The weight table has one row per selected
region (a parameter, five by default), so it is broadcast by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.config import ClimateSettings
from vigia.functions.calendar import month_from_index, month_index, month_of
from vigia.operators.cleaning import FACT_CTE
from vigia.operators.series import GAP_FILLED_MONTHLY_BY_REGION_SQL, MONTH_CTE, region_month_cells

MEASURES = ("t2m", "rh2m", "prec")


def climate_region_month(panel: DataFrame) -> DataFrame:
    """One row per (departamento, aniomes): the mean of the non-NULL values of each measure."""
    return panel.groupBy("departamento", "aniomes").agg(*[F.avg(m).alias(m) for m in MEASURES])


def region_climate(panel: DataFrame, settings: ClimateSettings) -> DataFrame:
    """The monthly climate of each region, with its gaps filled if ``settings`` ask for it."""
    return complete_climate(panel).select("departamento", "aniomes", *MEASURES) if settings.fill_gaps else climate_region_month(panel)


LOWEST_AND_HIGHEST = {"t2m": (None, None), "rh2m": (0.0, 100.0), "prec": (0.0, None)}


def complete_climate(panel: DataFrame) -> DataFrame:
    """Every region on every month of the panel; missing values are estimated and marked.

    An estimate is the region's mean for that calendar month, moved by how
    unusual the other regions were in that month, as far as the region has
    followed them in the past. A region without any value of its calendar
    month takes its own mean, shifted by the season of all regions; a measure
    it never has stays NULL. The table has one row for each region and month,
    so its windows are small.
    """
    known = climate_region_month(panel)
    span = known.agg(month_index(F.min("aniomes")).alias("lo"), month_index(F.max("aniomes")).alias("hi"))
    by_region = known.groupBy("departamento").agg(F.map_from_entries(F.collect_list(F.struct("aniomes", F.struct(*MEASURES)))).alias("_months"))
    months = F.explode(F.sequence(span.select("lo").scalar(), span.select("hi").scalar())).alias("_m")
    grid = by_region.select("departamento", "_months", months).withColumn("aniomes", month_from_index("_m"))
    grid = grid.select("departamento", "aniomes", month_of("aniomes").alias("_mes"), F.element_at("_months", F.col("aniomes")).alias("_v"))

    region, season, month, everything = (
        Window.partitionBy(*keys) for keys in (("departamento",), ("departamento", "_mes"), ("aniomes",), ())
    )
    all_of_season = Window.partitionBy("_mes")
    value = {m: F.col(f"_v.{m}") for m in MEASURES}
    grid = grid.withColumns({
        f"_normal_{m}": F.coalesce(
            F.avg(value[m]).over(season), F.avg(value[m]).over(region) + F.avg(value[m]).over(all_of_season) - F.avg(value[m]).over(everything)
        ) for m in MEASURES
    }).withColumns({f"_unusual_{m}": value[m] - F.col(f"_normal_{m}") for m in MEASURES})
    own = {m: F.coalesce(f"_unusual_{m}", F.lit(0.0)) for m in MEASURES}
    grid = grid.withColumns({
        f"_others_{m}": F.coalesce(
            F.try_divide(F.sum(f"_unusual_{m}").over(month) - own[m], F.count(f"_unusual_{m}").over(month) - value[m].isNotNull().cast("int")), F.lit(0.0)
        ) for m in MEASURES
    })

    def estimate(m: str) -> Column:
        follows = F.coalesce(F.nanvl(F.regr_slope(f"_unusual_{m}", f"_others_{m}").over(region), F.lit(0.0)), F.lit(0.0))
        guess = F.col(f"_normal_{m}") + F.greatest(F.lit(0.0), follows) * F.col(f"_others_{m}")
        low, high = LOWEST_AND_HIGHEST[m]
        guess = guess if low is None else F.when(guess.isNotNull(), F.greatest(guess, F.lit(low)))
        return guess if high is None else F.when(guess.isNotNull(), F.least(guess, F.lit(high)))

    filled = grid.select("departamento", "aniomes", *[value[m].alias(f"_{m}") for m in MEASURES], *[estimate(m).alias(f"_guess_{m}") for m in MEASURES])
    return filled.select(
        "departamento", "aniomes", *[F.coalesce(f"_{m}", f"_guess_{m}").alias(m) for m in MEASURES],
        *[(F.col(f"_{m}").isNull() & F.col(f"_guess_{m}").isNotNull()).alias(f"{m}_estimado") for m in MEASURES],
    )


CONSTANT = 1e-9  # anomalies that vary less are rounding errors


def climate_lead_correlation(cases: DataFrame, region_month: DataFrame, leads: int = 6) -> DataFrame:
    """How unusual weather of a region goes with its unusual case numbers 0 to ``leads`` months later.

    Unusual means apart from the region's mean for the calendar month; cases
    count as log(1 + cases). ``cases`` is (departamento, aniomes, casos) on a
    complete calendar. Months are calendar months, so gaps never shift a lead.
    """
    unusual = lambda value, *keys: F.col(value) - F.avg(value).over(Window.partitionBy("departamento", *keys, month_of("aniomes")))
    measured = region_month.select(
        "departamento", "aniomes", F.inline(F.array(*[F.struct(F.lit(m).alias("medida"), F.col(m).alias("valor")) for m in MEASURES]))
    )
    weather = measured.select("departamento", "medida", month_index("aniomes").alias("_m"), unusual("valor", "medida").alias("x"))
    logged = cases.select("departamento", "aniomes", F.log1p("casos").alias("_log")).join(region_month.select("departamento").distinct(), "departamento", "left_semi")
    each = logged.select("departamento", "aniomes", unusual("_log").alias("y")).withColumn("medida", F.explode(F.array(*map(F.lit, MEASURES))))
    each = each.withColumn("adelanto", F.explode(F.sequence(F.lit(0), F.lit(leads)))).withColumn("_m", month_index("aniomes") - F.col("adelanto"))
    paired = each.join(weather, ["departamento", "medida", "_m"], "left").withColumn("y", F.when(F.col("x").isNotNull(), F.col("y")))
    varies = lambda c: F.max(c) - F.min(c) > CONSTANT
    return paired.groupBy("departamento", "medida", "adelanto").agg(
        F.count("x").alias("n"),
        F.when(varies("x") & varies("y"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("x", "y")))).alias("correlacion"),
    )


def climate_weights(fact: DataFrame, settings: ClimateSettings = ClimateSettings()) -> DataFrame:
    """The selected regions and their share of the cases of all selected regions.

    With ``cutoff_year`` set, both the choice and the counts use only years up
    to it, so a test year never leaks into the training features.
    """
    rows = fact.where(F.col("departamento").isNotNull())
    if settings.cutoff_year is not None:
        rows = rows.where(F.col("ano") <= settings.cutoff_year)
    return top_region_weights(rows.groupBy("departamento").agg(F.sum("casos").cast("bigint").alias("casos")), settings)


class UnknownRegionsError(ValueError):
    """Regions were named that lack cases or climate."""


def region_names(settings: ClimateSettings) -> list[str]:
    """The named regions as the fact spells them, each once."""
    return sorted({name.strip(" ").upper() for name in settings.regions})


def require_regions(fact: DataFrame, panel: DataFrame, settings: ClimateSettings) -> None:
    """Raise if a named region has no cases or no climate; the names bound what is collected."""
    names = region_names(settings)
    for rows, what in ((fact, "cases"), (panel, "climate")) if names else ():
        known = {r[0] for r in rows.where(F.col("departamento").isin(names)).select("departamento").distinct().collect()}
        if lacking := [name for name in names if name not in known]:
            raise UnknownRegionsError(f"no {what} for region(s): {', '.join(lacking)}")


def top_region_weights(by_region: DataFrame, settings: ClimateSettings = ClimateSettings()) -> DataFrame:
    """Weights of the named regions, or of those with most cases, from a (departamento, casos) table.

    A NULL region sorts last and is dropped after the limit, so the choice is
    among named regions; filtering after the limit keeps this table's plan
    identical to other uses of the same aggregate, letting Spark reuse it.
    """
    ranked = by_region.orderBy(F.col("departamento").isNull(), F.desc("casos"), F.asc("departamento"))
    if settings.regions:
        top = by_region.where(F.col("departamento").isin(region_names(settings)))
    else:
        top = ranked.limit(settings.n_regions).where(F.col("departamento").isNotNull())
    everything = Window.partitionBy()
    return top.select(
        "departamento", "casos", (F.col("casos") / F.sum("casos").over(everything)).alias("peso")
    )


def weighted_national_climate(region_month: DataFrame, weights: DataFrame) -> DataFrame:
    """Per month: sum of weight x value over the selected regions.

    A measure is NULL for a month where any selected region has no value,
    absent or NULL, rather than silently summing fewer regions.
    """
    w = weights.select("departamento", "peso", F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    joined = region_month.join(F.broadcast(w), "departamento", "inner")
    aggs = [
        F.when(F.count(m) == F.max("_n"), F.sum(F.col("peso") * F.col(m))).alias(m) for m in MEASURES
    ]
    return joined.groupBy("aniomes").agg(*aggs)


def selected_regions(weights: DataFrame) -> DataFrame:
    return weights.select("departamento")


def _weights_from_cells(fact: DataFrame, cells: DataFrame, settings: ClimateSettings) -> DataFrame:
    if settings.cutoff_year is not None:
        return climate_weights(fact, settings)
    return top_region_weights(cells.groupBy("departamento").agg(F.sum("casos").alias("casos")), settings)


def national_monthly_climate_join(fact: DataFrame, panel: DataFrame, settings: ClimateSettings = ClimateSettings()) -> DataFrame:
    """National monthly cases beside the weighted climate; months missing on either side drop.

    The national series and the weights both come from one region x month
    aggregate of the fact.
    """
    cells = region_month_cells(fact)
    weights = _weights_from_cells(fact, cells, settings)
    climate = weighted_national_climate(region_climate(panel, settings), weights)
    national = cells.groupBy("aniomes").agg(F.sum("casos").alias("casos"))
    return national.join(climate, "aniomes", "inner").select("aniomes", "casos", *MEASURES)


def regional_monthly_climate_join(fact: DataFrame, panel: DataFrame, settings: ClimateSettings = ClimateSettings()) -> DataFrame:
    """Each selected region's monthly cases beside its own climate."""
    cells = region_month_cells(fact)
    regions = F.broadcast(selected_regions(_weights_from_cells(fact, cells, settings)))
    by_region = cells.join(regions, "departamento", "left_semi")
    return by_region.join(region_climate(panel, settings), ["departamento", "aniomes"], "inner").select(
        "departamento", "aniomes", "casos", *MEASURES
    )


# Reference SQL (DuckDB).
def _weights_cte(cutoff: int | None = None) -> str:
    where = "departamento IS NOT NULL" + (f" AND ano <= {cutoff}" if cutoff is not None else "")
    return f"""
top5 AS (SELECT departamento, count(*) AS casos FROM fact WHERE {where}
         GROUP BY departamento ORDER BY casos DESC, departamento LIMIT 5),
weights AS (SELECT departamento, CAST(casos AS BIGINT) AS casos, casos / sum(casos) OVER () AS peso FROM top5),
crm AS (SELECT departamento, aniomes, avg(t2m) AS t2m, avg(rh2m) AS rh2m, avg(prec) AS prec
        FROM clima_mensual GROUP BY departamento, aniomes),
wnc AS (SELECT c.aniomes,
          CASE WHEN count(c.t2m) = (SELECT count(*) FROM weights) THEN sum(w.peso * c.t2m) END AS t2m,
          CASE WHEN count(c.rh2m) = (SELECT count(*) FROM weights) THEN sum(w.peso * c.rh2m) END AS rh2m,
          CASE WHEN count(c.prec) = (SELECT count(*) FROM weights) THEN sum(w.peso * c.prec) END AS prec
        FROM crm c JOIN weights w ON c.departamento = w.departamento GROUP BY c.aniomes),
msn AS (SELECT aniomes, CAST(count(*) AS BIGINT) AS casos FROM fm GROUP BY aniomes),
nmj AS (SELECT m.aniomes, m.casos, w.t2m, w.rh2m, w.prec FROM msn m JOIN wnc w ON m.aniomes = w.aniomes),
rmj AS (SELECT r.departamento, r.aniomes, CAST(r.casos AS BIGINT) AS casos, c.t2m, c.rh2m, c.prec
        FROM (SELECT departamento, aniomes, count(*) AS casos FROM fm
              WHERE departamento IN (SELECT departamento FROM weights) GROUP BY departamento, aniomes) r
        JOIN crm c ON c.departamento = r.departamento AND c.aniomes = r.aniomes)"""


CLIMATE_CTE = f"{MONTH_CTE}, {_weights_cte()}"

CLIMATE_WEIGHTS_SQL = f"WITH {CLIMATE_CTE} SELECT * FROM weights"

CLIMATE_WEIGHTS_CUTOFF_SQL = f"WITH {MONTH_CTE}, {_weights_cte(2023)} SELECT * FROM weights"

CLIMATE_PANEL_SQL = """SELECT departamento, aniomes, aniomes // 100 AS ano, aniomes % 100 AS mes, t2m, rh2m, prec
FROM clima_mensual"""

CLIMATE_REGION_MONTH_SQL = """SELECT departamento, aniomes, avg(t2m) AS t2m, avg(rh2m) AS rh2m, avg(prec) AS prec
FROM clima_mensual GROUP BY departamento, aniomes"""

WEIGHTED_NATIONAL_CLIMATE_SQL = f"WITH {CLIMATE_CTE} SELECT * FROM wnc"

NATIONAL_MONTHLY_CLIMATE_JOIN_SQL = f"WITH {CLIMATE_CTE} SELECT * FROM nmj"

REGIONAL_MONTHLY_CLIMATE_JOIN_SQL = f"WITH {CLIMATE_CTE} SELECT * FROM rmj"

# The first five regions by name that have both cases and climate, weighted by their cases.
NAMED_CLIMATE_SQL = f"""
WITH {FACT_CTE},
elegidas AS (SELECT departamento FROM fact INTERSECT SELECT departamento FROM clima_mensual ORDER BY departamento LIMIT 5),
pesos AS (SELECT departamento, count(*) / sum(count(*)) OVER () AS peso FROM fact
          WHERE departamento IN (SELECT departamento FROM elegidas) GROUP BY departamento),
valores AS (SELECT departamento, aniomes, avg(t2m) AS t2m, avg(rh2m) AS rh2m, avg(prec) AS prec
            FROM clima_mensual GROUP BY departamento, aniomes)
SELECT aniomes, {", ".join(f"CASE WHEN count({m}) = (SELECT count(*) FROM pesos) THEN sum(peso * {m}) END AS {m}" for m in MEASURES)}
FROM valores JOIN pesos USING (departamento) GROUP BY aniomes
"""

CLIMATE_LEAD_SQL = f"""
WITH filled AS ({GAP_FILLED_MONTHLY_BY_REGION_SQL}),
y AS (SELECT departamento, aniomes // 100 * 12 + aniomes % 100 AS m,
             ln(1 + casos) - avg(ln(1 + casos)) OVER (PARTITION BY departamento, aniomes % 100) AS y FROM filled),
rm AS (SELECT departamento, aniomes, avg(t2m) AS t2m, avg(rh2m) AS rh2m, avg(prec) AS prec FROM clima_mensual GROUP BY ALL),
long AS (SELECT *, unnest(['t2m', 'rh2m', 'prec']) AS medida, unnest([t2m, rh2m, prec]) AS v FROM rm),
x AS (SELECT departamento, medida, aniomes // 100 * 12 + aniomes % 100 AS m,
             v - avg(v) OVER (PARTITION BY departamento, medida, aniomes % 100) AS x FROM long),
p AS (SELECT y.departamento, g.medida, l.adelanto, x.x, CASE WHEN x.x IS NOT NULL THEN y.y END AS y
      FROM y CROSS JOIN (SELECT unnest(['t2m', 'rh2m', 'prec']) AS medida) g CROSS JOIN range(0, 7) l(adelanto)
      LEFT JOIN x ON x.departamento = y.departamento AND x.medida = g.medida AND x.m = y.m - l.adelanto
      WHERE y.departamento IN (SELECT departamento FROM rm WHERE departamento IS NOT NULL))
SELECT departamento, medida, CAST(adelanto AS INTEGER) AS adelanto, count(x) AS n,
       CASE WHEN max(x) - min(x) > 1e-9 AND max(y) - min(y) > 1e-9 THEN corr(x, y) END AS correlacion
FROM p GROUP BY ALL"""
