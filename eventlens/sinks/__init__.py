"""Writers to external stores, batched per partition and idempotent on replay."""
