"""Column -> Column functions: every one is a Spark built-in expression, so it stays in codegen."""

from rosterflow.functions.filenames import client_id_of, creation_date_of, file_name_of
from rosterflow.functions.normalize import (
    DOB_LAYOUTS,
    dob_layout,
    dob_shape_matches,
    member_id_int,
    normalize_gender,
    normalize_phone,
    normalize_zip,
    parse_dob,
    parse_dob_strict,
)

__all__ = [
    "DOB_LAYOUTS",
    "client_id_of",
    "creation_date_of",
    "dob_layout",
    "dob_shape_matches",
    "file_name_of",
    "member_id_int",
    "normalize_gender",
    "normalize_phone",
    "normalize_zip",
    "parse_dob",
    "parse_dob_strict",
]
