"""Code tables of the movie-rating data set and lookups over them."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Viewer genders.
GENDERS = ["M", "F"]

# Viewer age codes and the age band each stands for.
AGE_BANDS = {
    "1": "Under 18",
    "18": "18-24",
    "25": "25-34",
    "35": "35-44",
    "45": "45-49",
    "50": "50-55",
    "56": "56+",
}

# Viewer occupation codes and their labels.
OCCUPATIONS = {
    "0": "other or not specified",
    "1": "academic/educator",
    "2": "artist",
    "3": "clerical/admin",
    "4": "college/grad student",
    "5": "customer service",
    "6": "doctor/health care",
    "7": "executive/managerial",
    "8": "farmer",
    "9": "homemaker",
    "10": "K-12 student",
    "11": "lawyer",
    "12": "programmer",
    "13": "retired",
    "14": "sales/marketing",
    "15": "scientist",
    "16": "self-employed",
    "17": "technician/engineer",
    "18": "tradesman/craftsman",
    "19": "unemployed",
    "20": "writer",
}

# Catalog genre labels and the name each is stored under (punctuation dropped
# from three of them).
GENRES = {
    "Action": "Action",
    "Adventure": "Adventure",
    "Animation": "Animation",
    "Children's": "Children",
    "Comedy": "Comedy",
    "Crime": "Crime",
    "Documentary": "Documentary",
    "Drama": "Drama",
    "Fantasy": "Fantasy",
    "Film-Noir": "FilmNoir",
    "Horror": "Horror",
    "Musical": "Musical",
    "Mystery": "Mystery",
    "Romance": "Romance",
    "Sci-Fi": "SciFi",
    "Thriller": "Thriller",
    "War": "War",
    "Western": "Western",
}


def literal_map(table: dict[str, str]) -> Column:
    """A constant MAP<STRING, STRING> column; Catalyst folds it once per plan."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(table.items())])


def decode(code: Column, table: dict[str, str]) -> Column:
    """The label of ``code``, or null for an unknown code."""
    return F.try_element_at(literal_map(table), code)
