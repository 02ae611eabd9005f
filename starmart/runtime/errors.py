"""Format exceptions as human-readable messages."""


def summarize_error(error: BaseException) -> str:
    """Join the messages of an exception and its causes into one line, without Java stack traces."""
    message = " ".join(str(error).split("\n\tat ")[0].split()) or type(error).__name__
    return (
        f"{message}. {summarize_error(error.__cause__)}" if error.__cause__ else message
    )
