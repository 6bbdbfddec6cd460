"""Business logic: staging, marts and analyses as DataFrame functions."""
