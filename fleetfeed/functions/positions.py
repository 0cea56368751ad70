"""Column expressions for the numeric and coordinate strings in the feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetfeed.functions.times import is_full_match

EARTH_RADIUS_KM = 6371.0

# Number of grid cells from -180 to 180 degrees, inclusive.
_LONGITUDE_CELL_COUNT = 36001

DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"
LONGITUDE_PATTERN = r"-?0*(?:180(?:\.0+)?|(?:1[0-7]\d|\d\d?)(?:\.\d+)?)"
LATITUDE_PATTERN = r"-?0*(?:90(?:\.0+)?|[0-8]?\d(?:\.\d+)?)"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal like -12.5 as a double; null for exponents, whitespace or invalid input."""
    return F.when(is_full_match(text, DECIMAL_PATTERN), text.try_cast("double"))


def is_valid_position(lon: Column, lat: Column) -> Column:
    """Check that `lon` and `lat` are decimals in [-180, 180] and [-90, 90], and not both zero.

    Validation runs on the raw strings, so slightly out-of-range values cannot round into range.
    """
    pair = F.concat_ws(" ", lon, lat)
    return is_full_match(
        pair, rf"(?=[^1-9]*+[1-9]){LONGITUDE_PATTERN} {LATITUDE_PATTERN}"
    )


def grid_cell(degrees: Column) -> Column:
    """Convert a coordinate string to hundredths of a degree, rounded down.

    The string is truncated to two decimal places before casting to avoid floating-point errors:
    as a double, 134.57 falls just below its cell boundary.
    """
    integer_length = F.length(F.substring_index(degrees, ".", 1))
    truncated = F.rint(F.left(degrees, integer_length + 3).try_cast("double") * 100)
    needs_floor_adjustment = degrees.startswith("-") & degrees.rlike(r"\.\d\d0*+[1-9]")
    return truncated.try_cast("int") - needs_floor_adjustment.cast("int")


def grid_bin(slot: Column, lon: Column, lat: Column) -> Column:
    """Encode a time-of-day slot and the `grid_cell` of each coordinate string as one bin ID."""
    slot_lon_key = slot.cast("long") * _LONGITUDE_CELL_COUNT + grid_cell(lon)
    return slot_lon_key * _LONGITUDE_CELL_COUNT + grid_cell(lat)


def great_circle_km(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Compute the haversine distance in km between two points given in degrees."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when(lat_a.isNotNull() & lat_b.isNotNull(), distance)
