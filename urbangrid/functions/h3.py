"""H3 cell indexing over whole Arrow batches.

An H3 cell is a hexagon of an aperture-7 grid laid on the gnomonic projection of
each face of an icosahedron (Sahr, White and Kimerling 2003). Within one face the
cells are points of the triangular lattice a + b*w (w = exp(2 pi i / 3)): the point's
gnomonic coordinate, scaled to the finest resolution, is rounded to the nearest
lattice point, and each coarser level divides by the aperture-7 generator
g = 3 + w (even resolution) or 3 + w^2 (odd resolution). The remainder of each
division is one of the seven child offsets and gives that level's digit.

The last quotient is the base cell's place on the face. A base cell takes its digits
in the axes of its home face, so digits found from another face are turned in steps of
60 degrees. All 122 base cells and their turns are derived from the icosahedron; only
the home faces, which the standard chose freely, are listed. The computation is double
and integer arithmetic, applied to whole Arrow batches with numpy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Two neighbouring corners of the icosahedron as unit vectors; they fix its orientation.
CORNER = (0.515455959944042, 0.381716898287133, -0.767200992517748)
NEXT_CORNER = (0.995009439436242, -0.091347795276428, 0.040147175877167)
# The 20 faces: base cell at the centre, and base cell at the corner the first axis points to.
FACES = (
    (16, 4), (2, 4), (7, 4), (26, 4), (31, 4), (50, 83), (25, 63), (36, 72), (64, 97), (75, 107),
    (57, 24), (46, 14), (71, 38), (96, 58), (85, 49), (95, 117), (90, 117), (105, 117), (119, 117), (114, 117),
)
# Home face (place in FACES) of each base cell that lies on an edge between two faces.
EDGE_HOMES = {
    1: 2, 5: 1, 11: 1, 13: 3, 19: 2, 22: 0, 28: 4, 30: 0, 35: 11, 39: 6,
    40: 7, 43: 3, 52: 10, 53: 4, 54: 12, 67: 5, 68: 16, 69: 8, 78: 15, 81: 14,
    82: 13, 86: 9, 91: 17, 93: 16, 99: 17, 102: 19, 108: 15, 110: 18, 116: 18, 120: 19,
}
# Home face of the two corners that five first axes point to; other corners have only one such face.
SHARED_CORNER_HOMES = {4: 0, 117: 19}
# Gnomonic distance from a face centre to a resolution-0 cell centre: (3 - sqrt 5) / 2.
RES0_GNOMONIC_UNIT = (3 - math.sqrt(5)) / 2
# H3 digit of each child offset (a, b) of the lattice: 0, w^2, w, -1, 1, -w, -w^2.
DIGIT_OF_OFFSET = {(0, 0): 0, (-1, -1): 1, (0, 1): 2, (-1, 0): 3, (1, 0): 4, (0, -1): 5, (1, 1): 6}
# Digits in counter-clockwise order; a corner cell has five neighbours and lacks digit 1.
DIGIT_CIRCLE = (3, 1, 5, 4, 6, 2)
MISSING_DIGIT = 1

_SQRT3_2 = math.sqrt(3) / 2
_W = complex(-0.5, _SQRT3_2)
# Lattice places of a face's three axes: 1, w, w^2.
_AXES = ((1, 0), (0, 1), (-1, -1))


def _unit(v):
    return v / np.linalg.norm(v, axis=-1, keepdims=True)


def _corners() -> np.ndarray:
    """The 12 corners: one, its five neighbours by turns of 72 degrees about it, and their antipodes."""
    axis, v = _unit(np.array(CORNER)), _unit(np.array(NEXT_CORNER))
    ring = [v * math.cos(t) + np.cross(axis, v) * math.sin(t) + axis * (axis @ v) * (1 - math.cos(t))
            for t in 2 * math.pi * np.arange(5) / 5]
    half = np.stack([axis, *ring])
    return np.concatenate([half, -half])


def _place(a: int, b: int) -> int:
    return (a + 2) * 5 + b + 2


class _Grid:
    """Frames of the 20 faces, and for every lattice place on them the base cell and its turns.

    ``turns`` holds steps of 60 degrees, or for corner cells steps along the five digits that
    exist. ``kind`` is 0 for hexagons and the direction that leaves the missing digit for
    corner cells: 1 counter-clockwise, -1 clockwise.
    """

    def __init__(self):
        corners = _corners()
        near = corners @ corners.T > 0.4
        np.fill_diagonal(near, False)
        triples = [(i, j, k) for i in range(12) for j in range(i) for k in range(j)
                   if near[i, j] and near[j, k] and near[i, k]]
        pairs = [(i, j) for i in range(12) for j in range(i) if near[i, j]]
        centres = _unit(np.stack([corners[list(t)].sum(axis=0) for t in triples]))
        middles = _unit(np.stack([corners[list(p)].sum(axis=0) for p in pairs]))

        def towards(f, c):
            """Cell between the centre of face ``f`` and its corner ``c``."""
            flat = corners[c] - (corners[c] @ centres[f]) * centres[f]
            return _unit(centres[f] + _unit(flat) * RES0_GNOMONIC_UNIT)

        keys = ([("corner", i) for i in range(12)] + [("edge", frozenset(p)) for p in pairs]
                + [("face", frozenset(t)) for t in triples]
                + [("inner", frozenset(t), c) for t in triples for c in t])
        points = np.concatenate([corners, middles, centres,
                                 np.stack([towards(f, c) for f, t in enumerate(triples) for c in t])])
        # Base cells are numbered from north to south.
        cell = {keys[i]: n for n, i in enumerate(np.argsort(-points[:, 2]))}

        face_of = {cell["face", frozenset(t)]: f for f, t in enumerate(triples)}
        order = [face_of[centre] for centre, _ in FACES]
        self.centre = centres[order]
        corner_of = {cell["corner", i]: i for i in range(12)}
        self.corner_ids = []
        ex = []
        for (_, first), f in zip(FACES, order):
            c, i = centres[f], corner_of[first]
            x = _unit(corners[i] - (corners[i] @ c) * c)
            left = [v for v in triples[f] if v != i]
            left.sort(key=lambda v: -(np.cross(c, x) @ corners[v]))
            self.corner_ids.append((i, *left))
            ex.append(x)
        self.ex = np.stack(ex)
        self.ey = np.cross(self.centre, self.ex)

        self.base = np.full((20, 25), -1, dtype="int64")
        self.turns = np.zeros((20, 25), dtype="int64")
        self.kind = np.zeros((20, 25), dtype="int64")
        faces_at = {}
        for f, ids in enumerate(self.corner_ids):
            for p in range(3):
                faces_at.setdefault(frozenset((ids[p], ids[p - 1])), []).append(f)
        for f, ids in enumerate(self.corner_ids):
            self.base[f, _place(0, 0)] = cell["face", frozenset(ids)]
            for p, c in enumerate(ids):
                a, b = _AXES[p]
                self.base[f, _place(a, b)] = cell["inner", frozenset(ids), c]
                self._set_corner(f, p, cell["corner", c], corners[c])
            for p, q in ((0, 1), (1, 2), (2, 0)):
                edge = frozenset((ids[p], ids[q]))
                (other,) = [g for g in faces_at[edge] if g != f]
                (pa, pb), (qa, qb) = _AXES[p], _AXES[q]
                middle = _place(pa + qa, pb + qb)
                self.base[f, middle] = cell["edge", edge]
                turn = self._turn(f, other, ids[p], ids[q])
                self.turns[f, middle] = 0 if EDGE_HOMES[cell["edge", edge]] == f else turn
                # Just across the edge lie the other face's cells next to the two shared corners.
                there = frozenset(self.corner_ids[other])
                for place, c in ((_place(2 * pa + qa, 2 * pb + qb), ids[p]),
                                 (_place(pa + 2 * qa, pb + 2 * qb), ids[q])):
                    self.base[f, place] = cell["inner", there, c]
                    self.turns[f, place] = turn

    def _turn(self, f: int, g: int, c: int, d: int) -> int:
        """Steps of 60 degrees from the axes of face f to those of its neighbour g; c and d are shared."""
        def along(h):
            ids = self.corner_ids[h]
            return _W ** ids.index(d) - _W ** ids.index(c)

        return round(np.angle(along(g) / along(f)) / (math.pi / 3)) % 6

    def _set_corner(self, f: int, p: int, number: int, at: np.ndarray) -> None:
        homes = [g for g, (_, first) in enumerate(FACES) if first == number]
        home = SHARED_CORNER_HOMES.get(number, homes[0])
        u, v = self.centre[home], self.centre[f]
        u, v = u - (u @ at) * at, v - (v @ at) * at
        steps = round(math.atan2(np.cross(u, v) @ at, u @ v) / (2 * math.pi / 5))
        place = _place(2 * _AXES[p][0], 2 * _AXES[p][1])
        self.base[f, place] = number
        # Seen from the first, second and third corner, the face lies towards digits 3, 5 and 6.
        self.turns[f, place] = (steps - (0, 1, 3)[p]) % 5
        self.kind[f, place] = -1 if p == 1 else 1


_GRID = _Grid()
_CIRCLE_PLACE = np.array([DIGIT_CIRCLE.index(d) if d else 0 for d in range(7)])
# Digit after n counter-clockwise turns of 60 degrees.
_TURNED = np.array([[DIGIT_CIRCLE[(DIGIT_CIRCLE.index(d) + n) % 6] if d else 0 for d in range(7)]
                    for n in range(6)])


def _generator(r: int):
    """Aperture-7 generator of level r in lattice coordinates (a, b) meaning a + b*w."""
    return (2, -1) if r % 2 else (3, 1)  # 3 + w^2 = 2 - w ; 3 + w


def _conj(g):
    # conj(a + b w) = a + b w^2 = (a - b) - b w
    return (g[0] - g[1], -g[1])


def _lattice_mul(a, b, c, d):
    """(a + b w)(c + d w) with w^2 = -1 - w, for arrays or ints."""
    return (a * c - b * d, a * d + b * c - b * d)


def _scale_constant(res: int) -> complex:
    z = complex(1.0, 0.0)
    for r in range(1, res + 1):
        ga, gb = _generator(r)
        z *= ga + gb * _W
    return z


def _nearest_lattice_point(z: np.ndarray):
    """(a, b) of the lattice point nearest to z, among the four corners of the enclosing rhombus."""
    bf = z.imag / _SQRT3_2
    a0, b0 = np.floor(z.real + bf / 2), np.floor(bf)
    corners = np.array([(0, 0), (1, 0), (0, 1), (1, 1)])
    a, b = a0 + corners[:, :1], b0 + corners[:, 1:]
    best = np.argmin((z.real - (a - b / 2)) ** 2 + (z.imag - b * _SQRT3_2) ** 2, axis=0)
    return (a0 + corners[best, 0]).astype("int64"), (b0 + corners[best, 1]).astype("int64")


def _corner_turns(digits: np.ndarray, steps: np.ndarray, leave: np.ndarray) -> np.ndarray:
    """Turns of 60 degrees for cells of corner base cells, whose digits never start with 1."""
    first = digits[np.arange(len(digits)), np.argmax(digits != 0, axis=1)]
    turns = np.where(first == MISSING_DIGIT, leave, 0)
    lead = _TURNED[turns % 6, first]
    start = _CIRCLE_PLACE[lead]
    # Place 1 of the circle is the missing digit: count the steps over the other five.
    five = (np.where(start > 1, start - 1, 0) + steps) % 5
    end = np.where(five > 0, five + 1, 0)
    return (turns + end - start) % 6


def _face_cells(p: np.ndarray, face: np.ndarray, res: int) -> np.ndarray:
    """Cells of unit vectors ``p``, each seen from the given face."""
    g = _GRID
    x, y, d = (np.einsum("ij,ij->i", p, axis[face]) for axis in (g.ex, g.ey, g.centre))
    a, b = _nearest_lattice_point((x + 1j * y) / d / RES0_GNOMONIC_UNIT * _scale_constant(res))
    lookup = np.zeros(9, dtype="int64")
    for (oa, ob), dg in DIGIT_OF_OFFSET.items():
        lookup[(oa + 1) * 3 + (ob + 1)] = dg
    digits = np.zeros((len(p), max(res, 1)), dtype="int64")
    for r in range(res, 0, -1):
        gen = _generator(r)
        na, nb = _lattice_mul(a, b, *_conj(gen))
        pa = np.rint(na / 7.0).astype("int64")
        pb = np.rint(nb / 7.0).astype("int64")
        qa, qb = _lattice_mul(pa, pb, *gen)
        digits[:, r - 1] = lookup[(a - qa + 1) * 3 + (b - qb + 1)]
        a, b = pa, pb
    place = _place(a, b)
    turns, kind = g.turns[face, place], g.kind[face, place]
    corner = np.flatnonzero(kind)
    if len(corner):
        turns[corner] = _corner_turns(digits[corner], turns[corner], kind[corner])
    digits = _TURNED[turns[:, None], digits]
    word = (1 << 59) | (res << 52) | (g.base[face, place] << 45)
    for r in range(1, 16):
        word |= (digits[:, r - 1] if r <= res else 7) << (3 * (15 - r))
    return word


def cells_numpy(lat: np.ndarray, lon: np.ndarray, res: int = 8) -> np.ndarray:
    """Vectorised H3 cells as int64 for degree arrays (0 where a coordinate is missing or out of range)."""
    lat = np.asarray(lat, dtype="float64")
    lon = np.asarray(lon, dtype="float64")
    out = np.zeros(lat.shape, dtype="int64")
    with np.errstate(invalid="ignore"):
        valid = np.isfinite(lat) & np.isfinite(lon) & (np.abs(lat) <= 90) & (np.abs(lon) <= 180)
    if not valid.any():
        return out
    phi, lam = np.radians(lat[valid]), np.radians(lon[valid])
    p = np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=1)
    out[valid] = _face_cells(p, np.argmax(p @ _GRID.centre.T, axis=1), res)
    return out


def _cell_udf(res: int):
    # Ship this module's code with the function so executors need not have the package installed.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @pandas_udf("string")
    def h3_cell_text(lat: pd.Series, lon: pd.Series) -> pd.Series:
        w = cells_numpy(lat.to_numpy(dtype="float64", na_value=np.nan),
                        lon.to_numpy(dtype="float64", na_value=np.nan), res)
        return pd.Series([format(int(x), "015x") if x else None for x in w], dtype="object")

    return h3_cell_text


def h3_cell(lat, lon, res: int = 8, only_when: Column | None = None) -> Column:
    """H3 cell (15 lower-case hex characters) of (lat, lon) in degrees.

    The lattice arithmetic runs in an Arrow-batched vectorised UDF (numpy over whole
    batches); the column is referenced once, so the plan evaluates it once. ``only_when``
    limits the work to rows where it is true (others get NULL), so a fallback is
    computed for the remainder only. Missing coordinates, NaN and values outside the
    valid range give NULL.
    """
    if not 0 <= res <= 15:
        raise ValueError("resolution must be in 0..15")
    latc = lat if isinstance(lat, Column) else F.col(lat)
    lonc = lon if isinstance(lon, Column) else F.col(lon)
    if only_when is not None:
        latc, lonc = F.when(only_when, latc), F.when(only_when, lonc)
    return _cell_udf(res)(latc.cast("double"), lonc.cast("double"))


def with_h3_cell(df: DataFrame, lat: str, lon: str, out: str, res: int = 8,
                 only_when: Column | None = None) -> DataFrame:
    """Add column ``out`` = :func:`h3_cell` of (lat, lon)."""
    return df.withColumn(out, h3_cell(lat, lon, res, only_when))


def h3_to_long(cell) -> Column:
    """64-bit integer of a 15-character hex cell index."""
    c = cell if isinstance(cell, Column) else F.col(cell)
    return F.conv(c, 16, 10).cast("long")


def h3_parent(cell, parent_res: int) -> Column:
    """Parent index at ``parent_res``: resolution field set and finer digits set to 7."""
    word = h3_to_long(cell)
    res_mask = ~(0xF << 52)
    digits_mask = 0
    for r in range(parent_res + 1, 16):
        digits_mask |= 7 << (3 * (15 - r))
    word = word.bitwiseAND(F.lit(res_mask).cast("long")).bitwiseOR(F.lit(parent_res << 52).cast("long"))
    word = word.bitwiseOR(F.lit(digits_mask).cast("long"))
    return F.lower(F.lpad(F.hex(word), 15, "0"))
