"""Non-retryable errors caused by the input data or the request."""


class HealthSparkError(Exception):
    """Base class for all healthspark errors."""


class InvalidArgumentError(HealthSparkError, ValueError):
    """A path, name, setting or request is invalid."""


class SchemaMismatch(HealthSparkError):
    """The data is missing a required column or does not match the target table's schema."""


class MissingTable(HealthSparkError):
    """The requested table or staged batch has not been written yet."""


class MissingDecoderError(HealthSparkError):
    """The package required to decode a file format is not installed."""


class NoInputDataError(HealthSparkError):
    """No usable input file was found for any subject."""


class RunStopped(HealthSparkError):
    """A run was stopped on request. It can be resumed with the same run id."""
