"""Post-dispatch jobs: open tracking, responses, triage and seller histories."""
