"""Structured Streaming jobs that update tables incrementally as uploads arrive.

Each ``*_stream`` function takes the stream from :func:`roomclime.streaming.uploads.read_uploads`
and a dedicated store, and returns a ``DataStreamWriter`` to pass to that module's ``start`` or
``run_available_now``. Results match a batch run over all uploads, regardless of arrival order.
"""
