"""Column expressions for flare classes, heliographic coordinates, activity levels and geomagnetic storm scales."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    create_map,
    get,
    lit,
    replace,
    substring,
    trim,
    when,
)

# In ascending order; a level's score is its index.
ACTIVITY_LEVELS = ("none", "low", "moderate", "high")
MODERATE_EVENT_COUNT = 3

# X-ray flux in nW/m2 of a flare of magnitude 1.0, by class letter.
CLASS_FLUX = {"A": 10, "B": 100, "C": 1_000, "M": 10_000, "X": 100_000}

# Minimum Kp index for storm levels G1 to G5. Kp is reported in thirds, and 4.67 counts as 5.
STORM_LEVEL_KP = (4.5, 5.5, 6.5, 7.5, 9.0)

_FLARE_CLASS_PATTERN = r"\A[ABCMX][0-9]{1,2}\.[0-9]\z"
_SOLAR_LOCATION_PATTERN = r"\A[NSns](?:[0-8][0-9]|90)[EWew](?:[0-8][0-9]|90)\z"


def has_flare_class(class_type: Column | str, *letters: str) -> Column:
    """Check whether the class starts with one of `letters` (case-sensitive). Return false for null."""
    return coalesce(substring(class_type, 1, 1).isin(*letters), lit(False))


def is_major_flare(class_type: Column | str) -> Column:
    return has_flare_class(class_type, "M", "X")


def flare_flux(class_type: Column) -> Column:
    """Return the exact flux in nW/m2 for a class such as M2.5, or null if the class is malformed."""
    flux_per_tenth = create_map(
        *[lit(x) for key, flux in CLASS_FLUX.items() for x in (key, flux // 10)]
    )
    tenths = replace(substring(class_type, 2, 4), lit(".")).try_cast("bigint")
    return when(
        class_type.rlike(_FLARE_CLASS_PATTERN),
        tenths * flux_per_tenth[substring(class_type, 1, 1)],
    )


def parse_solar_location(source_location: Column | str) -> tuple[Column, Column]:
    """Parse a location such as S16E55 into latitude and longitude (north and west positive), or nulls if malformed."""
    location = trim(source_location)

    def parse_coordinate(position: int, positive_direction: str) -> Column:
        sign = when(
            substring(location, position, 1).isin(
                positive_direction, positive_direction.lower()
            ),
            1,
        ).otherwise(-1)
        return when(
            location.rlike(_SOLAR_LOCATION_PATTERN),
            sign * substring(location, position + 1, 2).try_cast("int"),
        )

    return parse_coordinate(1, "N"), parse_coordinate(4, "W")


def activity_level(
    event_count: Column, has_m_class: Column, has_x_class: Column
) -> Column:
    """Return the highest activity level indicated by the flare classes or the event count."""
    class_score = when(has_x_class, 3).when(has_m_class, 2)
    count_score = when(event_count >= MODERATE_EVENT_COUNT, 2).when(event_count > 0, 1)
    return get(lit(list(ACTIVITY_LEVELS)), coalesce(class_score, count_score, lit(0)))


def activity_score(level: Column) -> Column:
    """Map an activity level to a score from 0 to 3. 'none' and unrecognized levels score 0."""
    return array_position(lit(list(ACTIVITY_LEVELS[1:])), level).cast("int")


def storm_scale(kp_index: Column) -> Column:
    """Map a Kp index to 'G1' (minor) through 'G5' (extreme), or 'G0' below the storm threshold."""
    return concat(
        lit("G"),
        sum((kp_index >= threshold).cast("int") for threshold in STORM_LEVEL_KP),
    )
