"""Validation and processing of service requests, individually or in batches from the queue."""
