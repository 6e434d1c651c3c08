"""Standard report parameters of the runnable reports.

The event tables cover February 2025; these are the defaults the ``run_*``
functions use when no parameter is passed.
"""

import datetime as dt

UTC = dt.timezone.utc

AS_OF = dt.datetime(2025, 3, 2, 18, 30, tzinfo=UTC)
RANGE_START = dt.datetime(2025, 2, 10, 0, 0, tzinfo=UTC)
RANGE_END = dt.datetime(2025, 2, 11, 12, 0, tzinfo=UTC)
USER_ID = 4417
DOMAIN = "media.lexipedia.example"
WATERMARK_MINUTES = 10
