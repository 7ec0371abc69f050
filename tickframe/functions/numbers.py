"""Null and NaN handling, numeric parsing and exact decimal arithmetic."""

from functools import reduce

# Venues quote at most eight decimal places. This precision lets Spark widen sums without reducing the scale.
DECIMAL_TYPE = "DECIMAL(26, 8)"
PRICE_SCALE_FACTOR = 100_000_000

_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def known(value: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({value}, NULL)"


def or_zero(value: str) -> str:
    """Replace null and NaN with 0."""
    return f"coalesce({known(value)}, 0D)"


def parse_integer(text: str, data_type: str = "BIGINT") -> str:
    """Parse a string as an integer."""
    return f"try_cast({text} AS {data_type})"


def parse_number(text: str, data_type: str = "DOUBLE") -> str:
    """Parse a numeric string, rejecting values such as ``NaN`` or ``1f`` that a plain cast would accept."""
    return (
        f"IF({text} RLIKE r'{_NUMBER_PATTERN}', try_cast({text} AS {data_type}), NULL)"
    )


def round_price(value: str) -> str:
    """Round a double to eight decimal places to remove floating-point error.

    ``round`` converts via a string, so it is only used for values that plain arithmetic could round incorrectly.
    """
    scaled = f"({value}) * {PRICE_SCALE_FACTOR}D"
    use_fast_path = f"abs({value}) < 1e6 AND abs({scaled} - rint({scaled})) < 0.25D"
    return f"IF({use_fast_path}, rint({scaled}) / {PRICE_SCALE_FACTOR}D + 0D, round({value}, 8))"


def to_decimal(value: str) -> str:
    """Cast to a decimal with scale 8 so that sums are order-independent."""
    return f"try_cast({value} AS {DECIMAL_TYPE})"


def to_decimal_or_zero(value: str) -> str:
    """Cast to a decimal with scale 8, replacing null and NaN with 0."""
    return f"coalesce({to_decimal(value)}, 0)"


def to_decimal_or_fail(value: str) -> str:
    """Cast like ``to_decimal``, but fail the job on overflow so that monetary amounts are not silently lost."""
    return _fail_on_overflow(to_decimal(value), value)


def exact_notional(price: str, size: str) -> str:
    """Multiply price by size at scale 16. The result is null only if an operand is; overflow fails the job.

    Spark rounds products whose precision would exceed 38, so large operands are split into integer and
    fractional parts before multiplying.
    """

    def split_decimal(value: str) -> tuple[str, str]:
        integer_part = f"CAST({to_decimal(value)} AS DECIMAL(18, 0))"
        return (
            integer_part,
            f"CAST({to_decimal(value)} - {integer_part} AS DECIMAL(8, 8))",
        )

    direct_product = (
        f"try_cast({price} AS DECIMAL(17, 8)) * try_cast({size} AS DECIMAL(20, 8))"
    )
    products = (
        f"try_cast({x} * {y} AS DECIMAL(37, 16))"
        for x in split_decimal(price)
        for y in split_decimal(size)
    )
    fallback_product = reduce(
        lambda acc, product: f"try_cast({acc} + {product} AS DECIMAL(37, 16))", products
    )
    return _fail_on_overflow(
        f"coalesce({direct_product}, {fallback_product})",
        f"double({price}) * double({size})",
    )


def round_half_even(value: str, scale: int) -> str:
    """Cast to a decimal with scale 8, round half-even and return a double. Missing values become 0."""
    return f"double(bround({to_decimal_or_zero(value)}, {scale}))"


def to_price_units(price: str) -> str:
    """Convert a price to the nearest fixed-point integer in units of 1e-8."""
    return f"try_cast({to_decimal(price)} * {PRICE_SCALE_FACTOR} AS BIGINT)"


def round_to_multiple(units: str, step: str) -> str:
    """Round ``units`` to the nearest multiple of a positive ``step``, breaking ties toward the even multiple."""
    remainder = f"pmod({units}, {step})"
    floored = f"({units} - {remainder})"
    should_round_up = f"2 * {remainder} > {step} OR (2 * {remainder} = {step} AND pmod({floored} DIV {step}, 2) = 1)"
    return f"({floored} + IF({should_round_up}, {step}, 0))"


def _fail_on_overflow(result: str, approx_value: str) -> str:
    message = f"concat('too large for exact arithmetic: ', {approx_value})"
    return f"coalesce({result}, IF({known(f'double({approx_value})')} IS NULL, NULL, raise_error({message})))"
