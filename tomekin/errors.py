"""Exceptions raised by jobs for problems the user can fix."""


class MissingInputError(FileNotFoundError):
    """A job input was not specified, does not exist or was only partially written."""


class CorruptInputError(ValueError):
    """An explicitly specified input file cannot be read."""


class StageError(RuntimeError):
    """A stage of a multi-stage job failed. Earlier stages are saved and are skipped on rerun."""


class SearchError(RuntimeError):
    """An approximate search did not reach its target quality within the allowed number of attempts."""
