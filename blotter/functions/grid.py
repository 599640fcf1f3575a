"""Cells of the earth's surface, about equally large everywhere, for joins by distance.

Rows of cells follow the latitude.  Rows nearer to a pole have fewer cells, so a cell never
gets much narrower, and the row closes on itself at 180 degrees.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_KM

# Keeps rounding from cutting a cell off.
_MARGIN = 1 + 1e-9


class Grid:
    """Cells in which any two points are at most ``km`` apart, or ``size`` times that.

    Larger cells hold more points to compare, but fewer of them are in reach of a position.
    """

    def __init__(self, km: float, radius_km: float = EARTH_RADIUS_KM, size: int = 1):
        self.reach = km / radius_km * _MARGIN
        self.step = math.degrees(0.98 * km * size / math.sqrt(2) / radius_km)

    def _row(self, lat: Column) -> Column:
        return F.floor(lat / self.step).cast("int")

    def _row_cells(self, row: Column) -> Column:
        """Cells of a row; its edge nearer to the equator is the longer one."""
        edge = F.when(row >= 0, row).otherwise(-row - 1) * self.step
        return F.greatest(F.ceil(F.cos(F.radians(edge)) * 360 / self.step), F.lit(1)).cast("int")

    def cell(self, lat: Column, lng: Column) -> Column:
        """(row, place) of the cell that holds a position."""
        row = self._row(lat)
        cells = self._row_cells(row)
        place = F.floor(F.pmod(lng + 180, F.lit(360.0)) / 360 * cells).cast("int")
        return F.struct(row.alias("row"), F.least(place, cells - 1).alias("place"))

    def cells_in_reach(self, lat: Column, lng: Column) -> Column:
        """Array of all cells that may hold a point within ``km`` of a position."""
        up = math.degrees(self.reach)
        sideways = F.sin(F.lit(self.reach)) / F.cos(F.radians(lat))
        wide = F.when((sideways > 0) & (sideways < 1), F.degrees(F.asin(sideways)) * _MARGIN).otherwise(180.0)
        at = F.pmod(lng + 180, F.lit(360.0))

        def in_row(row: Column) -> Column:
            cells = self._row_cells(row)
            first = F.floor((at - wide) / 360 * cells).cast("int")
            last = F.least(F.floor((at + wide) / 360 * cells).cast("int"), first + cells - 1)
            return F.transform(
                F.sequence(first, last), lambda n: F.struct(row.alias("row"), F.pmod(n, cells).alias("place"))
            )

        return F.flatten(F.transform(F.sequence(self._row(lat - up), self._row(lat + up)), in_row))
