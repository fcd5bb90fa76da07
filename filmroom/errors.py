"""Exception types that callers can handle separately."""


class FilmroomError(Exception):
    """Base class for errors raised by this package."""


class SchemaError(FilmroomError):
    """An input is missing a required column."""


class ModelError(FilmroomError):
    """A stored model does not match the architecture it is loaded into."""


class RejectedRowsError(FilmroomError):
    """A job encountered invalid rows in strict mode."""


class SurplusScoresError(FilmroomError):
    """A score set is longer than its id list, so it cannot belong to that list."""


class StoreError(FilmroomError):
    """A folder does not hold what was asked for, or already holds what was to be written."""
