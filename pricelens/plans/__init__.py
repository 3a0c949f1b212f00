"""Multi-step jobs: runs over landed files, plan versions, stored tables."""
