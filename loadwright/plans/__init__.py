"""End-to-end jobs: loads over any source DataFrame, and the claim jobs built on them."""
