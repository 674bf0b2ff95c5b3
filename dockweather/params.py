"""Parameters of the weather and demand jobs, with the study's defaults."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
import hashlib
import json


@dataclass(frozen=True)
class RegionParams:
    """Square region of interest around the city and the weather years kept.

    A catalogue station is regional when both (lat - centre_lat)^2 and
    (lon - centre_lon)^2 are strictly below half_width^2.
    """

    centre_lat: float = 40.730610
    centre_lon: float = -73.935242
    half_width: float = 3.0
    years: tuple[int, ...] = (2013, 2014)


@dataclass(frozen=True)
class DemandParams:
    """Neighbour matching settings for the dock-day demand job.

    radius is in planar degrees (latitude and longitude treated as a plane),
    cap is the largest number of neighbours kept per dock, nearest first.
    """

    region: RegionParams = field(default_factory=RegionParams)
    radius: float = 0.2
    cap: int = 20
    count_col: str | None = "gender"

    def fingerprint(self) -> str:
        """Stable hash of the parameters, used to tag saved results."""
        text = json.dumps(asdict(self), sort_keys=True, default=list)
        return hashlib.sha256(text.encode()).hexdigest()[:16]
