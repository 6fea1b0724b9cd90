"""Change-tracking jobs: change feeds, upserts, restatements and validity periods."""
