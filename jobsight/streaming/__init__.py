"""The monthly job driven by a file stream (see ``monthly_stream``)."""
