"""Column functions on cluster ids and tile file names.

A cluster id is two letters of country, four digits of survey year and eight
digits of cluster number, such as ``KQ200400012345``. All functions are built
from Spark SQL expressions, so they stay inside whole-stage code generation and
return null instead of failing on a malformed id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a well-formed cluster id: 2 letters, 4 digits of year, 8 of cluster.
CLUSTER_ID_PATTERN = r"^[A-Za-z]{2}[0-9]{4}[0-9]{8}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def country_of(cluster_id) -> Column:
    """Leading two letters of the id, or null when it does not start with two letters."""
    return F.regexp_substr(_col(cluster_id), F.lit(r"^[A-Za-z]{2}"))


def year_of(cluster_id) -> Column:
    """First run of four digits of the id as an integer, or null when there is none."""
    return F.regexp_substr(_col(cluster_id), F.lit(r"[0-9]{4}")).cast("int")


def country_code(country) -> Column:
    """Decimal character codes of the two letters joined as digits: ``AL`` gives 6576."""
    c = _col(country)
    first = F.ascii(F.substring(c, 1, 1))
    second = F.ascii(F.substring(c, 2, 1))
    return F.when(F.length(c) == 2, F.concat(first.cast("string"), second.cast("string")).cast("int"))


def survey_folder(country, year) -> Column:
    """Folder of a survey's tiles: ``AL`` and 2008 give ``AL2008_2008``."""
    y = _col(year).cast("string")
    return F.concat(_col(country), y, F.lit("_"), y)


def file_name_of(path) -> Column:
    """Text after the last slash of a path."""
    return F.substring_index(_col(path), "/", -1)


def file_stem(path) -> Column:
    """File name up to its first dot: ``KQ200400012345.npy`` gives ``KQ200400012345``."""
    return F.substring_index(file_name_of(path), ".", 1)


def id_from_tile_name(path) -> Column:
    """Cluster id a tile file name gives.

    The first six characters of the file name, plus the text after its last
    underscore up to the next dot, left-padded with zeros to eight characters
    and never cut: ``AL2008_2008_17.tfrecord`` gives ``AL200800000017``.
    """
    name = file_name_of(path)
    number = F.substring_index(F.substring_index(name, "_", -1), ".", 1)
    padded = F.lpad(number, F.greatest(F.lit(8), F.length(number)), "0")
    return F.concat(F.substring(name, 1, 6), padded)


def is_cluster_id(cluster_id) -> Column:
    """True when the value has the shape of a cluster id."""
    return _col(cluster_id).rlike(CLUSTER_ID_PATTERN)


def clean_id(cluster_id) -> Column:
    """Id with surrounding white space removed and letters upper-cased."""
    return F.upper(F.trim(_col(cluster_id)))
