"""Great-circle geometry as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.config import EARTH_RADIUS_KM


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km; the inner term is capped at 1 so rounding never breaks asin."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def unit_xyz(lat: Column, lon: Column, radius: float = EARTH_RADIUS_KM) -> tuple[Column, Column, Column]:
    """Cartesian coordinates in km of a point on the sphere."""
    p, l = F.radians(lat), F.radians(lon)
    return (F.lit(radius) * F.cos(p) * F.cos(l), F.lit(radius) * F.cos(p) * F.sin(l), F.lit(radius) * F.sin(p))


def grid_cell(lat: Column, lon: Column, cell_km: float) -> Column:
    """3-D grid cell (struct of three ints) of a point; any two points closer than
    ``cell_km`` along the surface lie in the same or adjacent cells, at the poles
    and across the date line alike, because the chord is never longer than the arc."""
    x, y, z = unit_xyz(lat, lon)
    return F.struct(
        F.floor(x / cell_km).cast("int").alias("cx"),
        F.floor(y / cell_km).cast("int").alias("cy"),
        F.floor(z / cell_km).cast("int").alias("cz"),
    )


def neighbour_cells(cell: Column) -> Column:
    """Array of the 27 cells around (and including) a grid cell."""
    offs = F.array(*[F.lit(v) for v in (-1, 0, 1)])
    return F.flatten(F.transform(offs, lambda dx: F.flatten(F.transform(offs, lambda dy: F.transform(
        offs, lambda dz: F.struct(
            (cell["cx"] + dx).alias("cx"), (cell["cy"] + dy).alias("cy"), (cell["cz"] + dz).alias("cz")))))))
