"""Exceptions raised by recordflow jobs."""


class RecordflowError(Exception):
    """Base class for this library's exceptions."""


class SourceError(RecordflowError):
    """An input cannot be opened or does not match the expected CSV format."""


class ColumnError(RecordflowError):
    """A required column is missing, or a column name is duplicated."""


class UnreadableValuesError(RecordflowError):
    """The input contains unparseable values and the job is configured to fail on them."""


class TableExistsError(RecordflowError):
    """The target table already exists and the save mode is ``fail``."""


class CredentialsError(RecordflowError):
    """A required database username or password is missing."""


class PublishError(RecordflowError):
    """One or more outputs could not be written."""


def summarise_error(error: Exception) -> str:
    """Return the first line of an error message, without the stack trace that Spark appends."""
    cause = getattr(error, "java_exception", error)
    return str(cause).strip().partition("\n")[0]
