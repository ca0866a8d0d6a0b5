"""Recruiting tables: a full ``raw`` copy and a webhook-fed ``stream`` replica."""
