from contextvars import copy_context

from playmart.llm.frames import _SHUFFLE_CLEANUP_CONF, written_steps


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_scope_exits(spark):
    scopes = [(copy_context(), written_steps(spark)) for _ in range(2)]
    for context, scope in scopes:
        context.run(scope.__enter__)
    cleanup_settings = []
    for context, scope in scopes:
        context.run(scope.__exit__, None, None, None)
        cleanup_settings.append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
    assert cleanup_settings == ["true", "false"]
