"""The retail models: staging, marts, landing rules, metrics, customer loads and checks."""
