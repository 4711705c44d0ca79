"""Positions, grid cells, regions and distances. Positions are (latitude, longitude) pairs in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS_PER_DEGREE = 100
CELL_COLUMNS = ["cell_lat", "cell_lon"]
REGION_COLUMNS = ["region_lat", "region_lon"]


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_valid_coordinate(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """Check that ``lat`` is in [-90, 90] and ``lon`` in [-180, 180]. NaN sorts above every number, so it also fails."""
    return _to_column(lat).between(-90.0, 90.0) & _to_column(lon).between(-180.0, 180.0)


def squared_distance(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the square of :func:`distance`."""
    delta_lat = _to_column(lat1) - _to_column(lat2)
    delta_lon = _to_column(lon1) - _to_column(lon2)
    return delta_lat * delta_lat + delta_lon * delta_lon


def distance(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the Euclidean distance in degrees, the metric used by the matcher."""
    return F.sqrt(squared_distance(lat1, lon1, lat2, lon2))


def to_box() -> Column:
    """Return the minimum distance from ``lat``, ``lon`` to bounding box ``south``, ``north``, ``west``, ``east``."""
    delta_lat = F.expr("greatest(south - lat, lat - north, 0D)")
    delta_lon = F.expr("greatest(west - lon, lon - east, 0D)")
    return F.sqrt(delta_lat * delta_lat + delta_lon * delta_lon)


def cell(
    lat: Column | str = "lat", lon: Column | str = "lon", prefix: str = ""
) -> list[Column]:
    """Return the latitude and longitude indices of the 0.01-degree grid cell containing a position."""
    return [
        F.floor(_to_column(degrees) * CELLS_PER_DEGREE).cast("int").alias(prefix + name)
        for degrees, name in zip((lat, lon), CELL_COLUMNS)
    ]


def region(lat: Column | str = "lat", lon: Column | str = "lon") -> list[Column]:
    """Return the latitude and longitude indices of the one-degree region containing a position."""
    return [
        F.floor(degrees).cast("int").alias(name)
        for degrees, name in zip((lat, lon), REGION_COLUMNS)
    ]


def region_name(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """Format a position's region as a string, such as ``44:-1``."""
    return F.concat_ws(":", F.floor(lat), F.floor(lon))


def encode_cell_id(cell_lat: str, cell_lon: str) -> Column:
    """Encode a grid cell as a single integer id, so that cells in the same region have contiguous ids."""
    lat_index = f"(bigint({cell_lat}) + 9000)"
    lon_index = f"(bigint({cell_lon}) + 18000)"
    return F.expr(
        f"(({lat_index} div 100) * 1000 + {lon_index} div 100) * 10000 + {lat_index} % 100 * 100 + {lon_index} % 100"
    )


def decode_cell_id(cell_id: str) -> list[Column]:
    """Decode an id from :func:`encode_cell_id` into ``cell_lat`` and ``cell_lon``."""
    return [
        F.expr(
            f"int({cell_id} div 10000000 * 100 + {cell_id} % 10000 div 100 - 9000) AS cell_lat"
        ),
        F.expr(
            f"int({cell_id} div 10000 % 1000 * 100 + {cell_id} % 100 - 18000) AS cell_lon"
        ),
    ]
