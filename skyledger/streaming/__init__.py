"""Structured Streaming jobs that process the live feed.

Each job returns an unstarted ``DataStreamWriter``. Run it with ``running.catch_up`` from a
scheduler, or with ``running.run_continuously`` as a long-running application.
"""
