"""Settings for filtering and merging feeds and consolidating their stops."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal


@dataclass(frozen=True)
class TransverseMercator:
    """Parameters of a transverse Mercator projection in metres. The ellipsoid defaults to GRS80."""

    central_meridian: float
    scale: float
    false_easting: float
    false_northing: float
    semi_major_axis: float = 6378137.0
    inverse_flattening: float = 298.257222101


# The Polish national grid.
EPSG_2180 = TransverseMercator(
    central_meridian=19.0,
    scale=0.9993,
    false_easting=500_000.0,
    false_northing=-5_300_000.0,
)


@dataclass(frozen=True)
class Settings:
    """Configuration for merging feeds.

    Attributes:
        route_types: GTFS route types to keep; 2 is rail.
        name_rules: Required route short name prefix per feed, used to filter mixed feeds.
        publisher_url: Replaces the URL of every agency.
        id_separator: Separator between the feed code and the id. Without one, ``AB`` + ``L1`` and
            ``ABL`` + ``1`` collide.
        null_tokens: CSV values to treat as null, in addition to blank values.
        radius_m: Catchment radius of a stop in metres. Stops whose catchments intersect are neighbours.
        station_prefix: Prefix added to a stop id to form a station id.
        prefer: Tie-breaker for a stop that matches several stations: the station whose id derives from
            the stop's lowest-id neighbour (``own``), or the station with the smallest id (``min_id``).
        grid: Projection used for distance calculations.
    """

    route_types: tuple[int, ...] = (2,)
    name_rules: Mapping[str, str] = field(default_factory=lambda: {"SKMW": "S"})
    publisher_url: str = "https://publisher.example/"
    id_separator: str = ""
    null_tokens: tuple[str, ...] = ()
    radius_m: float = 130.0
    station_prefix: str = "n_"
    prefer: Literal["own", "min_id"] = "own"
    grid: TransverseMercator = EPSG_2180

    def __post_init__(self) -> None:
        if not self.radius_m > 0:
            raise ValueError(f"radius_m must be positive, not {self.radius_m}")
        if self.prefer not in ("own", "min_id"):
            raise ValueError(f"prefer must be 'own' or 'min_id', not {self.prefer!r}")

    @property
    def reach_m(self) -> float:
        """Maximum distance in metres between two stops whose catchments intersect."""
        return 2.0 * self.radius_m


DEFAULTS = Settings()
