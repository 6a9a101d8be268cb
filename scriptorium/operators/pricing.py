"""Order pricing as column expressions over parsed requests.

Rates and rules are arguments; a rule is a function returning a ``Column``
adjustment, so user rules stay visible to the optimizer.  Money is decimal
throughout and never rounded, so totals may be negative.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, trim_white
from .sequence import join_on_keys

AMOUNT = "decimal(24,4)"


def D(x: str) -> Column:
    return F.lit(Decimal(x))


@dataclass(frozen=True)
class Rates:
    """Pricing rates; the defaults are the service's published rates."""
    tax: str = "0.08"
    express_rate: str = "0.15"
    express_fee: str = "3.50"
    standard_rate: str = "0.08"
    standard_fee: str = "1.50"
    save_rate: str = "0.10"
    freeship_amount: str = "7.50"


def classify(name: Column, notes: Column) -> dict[str, Column]:
    """Tier, priority, region and note from the raw customer name and notes."""
    upper = F.upper(name)
    return {
        "tier": F.when(upper.contains("VIP"), "vip").otherwise("standard"),
        "priority": F.when(upper.contains("CEO"), "P1").when(upper.contains("VIP"), "P2").otherwise("P3"),
        "region": F.when(F.length(name) > 5, F.substring(name, 1, 3)).otherwise("NA"),
        "note": F.coalesce(F.upper(notes), F.lit("")),
    }


def line_rollup(items: Column, rates: Rates = Rates()) -> dict[str, Column]:
    """Line count, subtotal (price x quantity) and tax (rate x unit price,
    ignoring quantity) folded over the item array, exactly.  A line without a
    price or a quantity adds nothing."""
    zero = F.lit(Decimal("0")).cast(AMOUNT)
    subtotal = F.aggregate(items, zero, lambda acc, x: (acc + F.coalesce(x["unit_price"] * x["quantity"], zero)).cast(AMOUNT))
    tax = F.aggregate(items, zero, lambda acc, x: (acc + F.coalesce(x["unit_price"] * D(rates.tax), zero)).cast(AMOUNT))
    return {"line_count": F.size(items).cast("int"), "subtotal": subtotal, "tax": tax}


def charges(subtotal: Column, tax: Column, express: Column, coupon: Column,
            rates: Rates = Rates()) -> dict[str, Column]:
    """Shipping, coupon discount and the total before rules."""
    shipping = F.when(express, subtotal * D(rates.express_rate) + D(rates.express_fee)) \
        .otherwise(subtotal * D(rates.standard_rate) + D(rates.standard_fee)).cast(AMOUNT)
    code = F.upper(coupon)
    discount = F.when(is_blank(coupon), D("0")) \
        .when(code.startswith("SAVE"), subtotal * D(rates.save_rate)) \
        .when(code.contains("FREESHIP"), D(rates.freeship_amount)) \
        .otherwise(D("0")).cast(AMOUNT)
    return {"shipping": shipping, "discount": discount,
            "base_total": (subtotal + shipping + tax - discount).cast(AMOUNT)}


Rule = Callable[[dict[str, Column]], Column]


def vip_discount(ctx: dict[str, Column]) -> Column:
    return F.when(ctx["tier"] == "vip", D("-10")).otherwise(D("0"))


def review_fee(ctx: dict[str, Column]) -> Column:
    return F.when(ctx["review_required"], D("2.50")).otherwise(D("0"))


def many_lines_fee(ctx: dict[str, Column]) -> Column:
    return F.when(ctx["line_count"] > 3, D("5")).otherwise(D("0"))


DEFAULT_RULES: tuple[Rule, ...] = (vip_discount, review_fee, many_lines_fee)


def apply_rules(total: Column, ctx: dict[str, Column], rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """Fold the rules' adjustments, in order, into one expression."""
    for rule in rules:
        total = total + rule(ctx)
    return total.cast(AMOUNT)


def normalised_lines(items: Column) -> Column:
    """Items with line numbers from 1 and defaults: sku UNKNOWN, blank
    description 'No description', NULL warehouse from the last item (which may
    be NULL too), then Z1."""
    last_wh = F.try_element_at(items, F.lit(-1))["warehouse"]
    return F.transform(items, lambda x, i: F.struct(
        (i + 1).cast("int").alias("line"),
        F.coalesce(x["sku"], F.lit("UNKNOWN")).alias("sku"),
        F.when(is_blank(x["description"]), F.lit("No description")).otherwise(x["description"]).alias("description"),
        x["unit_price"].alias("unit_price"),
        x["quantity"].alias("quantity"),
        F.coalesce(x["warehouse"], last_wh, F.lit("Z1")).alias("warehouse")))


def first_arrivals(accepted: DataFrame, order: Sequence[str] = ("received_at", "request_id")) -> DataFrame:
    """Each trimmed name, as ``customer``, with its earliest arrival ``_first``.
    Names are a partial aggregate: a frequent customer costs one small row per task."""
    return accepted.groupBy(trim_white("customer").alias("_name")).agg(F.min(F.struct(*order)).alias("_first")) \
        .select(F.col("_name").alias("customer"), "_first")


def repeat_flags(accepted: DataFrame, order: Sequence[str] = ("received_at", "request_id"),
                 first_seen: DataFrame | None = None) -> DataFrame:
    """Add ``review_required``: an earlier accepted request's trimmed name equals
    this request's raw name exactly.

    The first arrivals are those of ``accepted`` itself, unless ``first_seen``
    has them; they are joined back on the raw name.
    """
    first_seen = first_arrivals(accepted, order) if first_seen is None else first_seen
    flagged = join_on_keys(accepted, first_seen, ["customer"], how="left", keep=["_first"])
    return flagged.withColumn(
        "review_required",
        F.coalesce(F.col("_first") < F.struct(*[F.col(c) for c in order]), F.lit(False))).drop("_first")
