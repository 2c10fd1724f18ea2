"""English words by frequency in manuals and other documentation: the most frequent of any length, and longer ones."""

WORDS = """
    the for and this not from with that are used use can will see which set all when any file but only return have may should value following other
    name one was has using library default some also without more function specified number does same error then version available these must first
    code than its you information terms into list files new type returns int argument instead source about text been example where each either output
    section before functions data above values string case current system under they except given details returned after written time defined such
    call there option since support including process attributes like otherwise program long copy way free need found read user provided line command
    http https both format names software make contains added result their modify space standard out were them two zero supported change while single
    options size order left documentation get below useful being even character class later many your associated different called via uses page
    generated calls would entries between bytes package arguments always created required implementation else calling object just import because
    explanation directory char void what possible additional described safety systems too last cannot makes valid most part those passed field whether
    memory how included structure already variable success include removed form check empty allow end mode work changes errors add based versions
    strings currently means multiple specify pointer could input done write behavior message contain itself next run allows match characters provides
    create types entry specific needed here might well address least indicate provide conditions path double sets access unless fields now control
    present copyright necessary permission right generate complete equivalent until point module full length pass containing within help copies binary
    corresponding off through flag special various contents integer similar try want ignored open require local longer back another print buffer
    existing description undefined optional environment notice exist disable kernel operation state named warning unsigned running take simple
    interface handle application index rights directly automatically cases failure changed invalid setting manual find bit made compatibility test
    during rather parameter distribution key parameters start true previous configuration requires turn explicitly give nothing still shall display
    supports numbers exit avoid headers results marked appropriate second usage addition old method justification remove prior programs flags array
    hyphenation feature over header original root man specifies exists actually particular never maximum build group def bug granted determine stored
    distribute items takes warnings future deal short fail request range cause installed level enabled lines own includes extension whose less
    formatting further status against obtain missing listed byte reference known applications fails caller release respectively subject link starting
    users definitions effect static once follows update several info usually limitation ensure prefix syntax block times actual expected merge
    contained earlier pages redistribute very common messages stuff works occur our large modified internal limit implied parts variables hereby
    operations points extra table macro place context correct writing needs matches every permit matching self deprecated implemented filename mark
    along per allowed location documents restriction objects again etc target permitted server defaults fixed register therefore older occurs license
    commit according adjust sell requested allocated received three arbitrary report ignore normal yet bits global separate commands checks
    distributed related portability due override enable script main reserved note perform portions much nonzero encoding features look few search base
    previously purpose literal certain able exception appear reading define public rules creates directories margin extensions attempt immediately
    person count intended considered equal handling quotes stream creating taken general obtaining fix sure document substantial initial style show
    supplied keys better failed around nor expand descriptor implementations regular relative small quote publish reason indicates correctly break
    macros null raise followed apply continue shell disabled issue instance lists private strict tests protocol shared signal warranty built course
    reads charge checking device exactly resulting did whom know send persons pointed suitable updated prevent false methods element processing
    compatible simply entire working furnished specification symbols refer minor sequence enough implement install store event sublicense devices
    performance keep others elements had obtained problem structures causes real determined depends host introduced outside defines parent encoded
    returning probably custom log links configured dependency thus depending inside bugs modification promote greater passing performed constants
    something minimum down together though advertising translations published doing repository attribute larger verbatim meaningful properly convert
    negative shown pointers allocate trailing load network tree definition adds dash upstream domain handled low packages sent paths security wrapper
    adding possibly documented specifying unused placed making obsolete fashion project problems sub hash service content requests having removes
    unstable processes close follow dependencies modules position locale across normally patch absolute amount typically scripts top meaning
    resolution switch debugging core algorithm compiler parse functionality replace beginning spaces alternative separated client none mapping
    restrict subsequent thread positive constant pattern applied language filenames occurred offset yourself freed initialized anything really tool
    configure individual remaining storage libraries building invoked shows alias successful predefined things parsing put ones explicit accept
    executed depend recommended references representation machine upon however forms replaced port stack transform often settings date technical total
    cache desired limited converted hope map suffix comment authorization major extended stop issues select compiled neither wrong interpreted words
    updates compile executable nroff database choose debug final namespace action conversion relevant testing likely who creation dashes rest delete
    printed threads leading duplicate seconds metadata copied comments fixes whole successfully mistakes reports loop opened temporary split started
    refers blocks mask mechanism experimental socket consulted safe tools terminal sources good gets members derived nicer let identical checked tag
    portable identifier resource fully shift groff float generally platforms produce broken parsed starts unknown underlying condition releases
    changelog symbol unique plus race writes patches applies groups record latter sale recent assume examples expression reasons reported external
    referred please gives treated pair maintained referenced overflow sign execute hold account wait titles newer remote allowing filter team
    architectures detect selected linked typing regardless interfaces appeared reset looks subsections force runtime terminated caused suite affect
    unit supporting formats aliases kind internally removing policy happen overrides permissions important item runs changing newline routines prints
    preamble basic builds differences summary behaviour omitted released moved connection side family loaded clear raw allocation move consider child
    passes proper timeout skip execution exact difference determines displayed destination represent generation pitch assigned optionally compliance
    random resources symbolic getting everything git property addresses unbreakable priority handler indicating handles accepted generic sizes omega
    improve semantics fact upload width drop easier early rule response logic operate implements limits platform session declared apt member
    installation ends trying signed dynamic reached architecture clean hard window seen reduce lower usual why save bad detailed verbose four retain
    setup care happens higher processed primary standards requirements become assumed modern located places easy operating automatic thing parallel
    component licensed verify tags generating hardware stable appears docs cast corrections active components quite describes initialization len
    descriptors enables printing direct lookup consistent initialize tokens combination tries utility disk loading closed indicated translation
    properties past warn word best buffers tell requirement management scope mostly numeric boolean smaller succeeds displays listing unnecessary
    readable decimal native ways symlink stores improvements visible performs expect signature becomes providing legacy notes deleted development
    slightly queue effective designed completely branch sort variant discussion going receive compilation independent retrieve events purposes virtual
    themselves leave incorrect represents patterns hexadecimal describing preserved accepts mean matched image sending token forward accessed scheme
    renamed sense closes logging understand especially generates crash locally encountered codes produces revision reporting archive waiting third
    pathname although query attempts unchanged assert detected latest represented come capabilities idea wish looking restrictions manually remain
    preferred instances extent targets keyword statement yield overridden modes color silently signals behaves says classes export dealing
    authentication factors bound fit gcc opening naming invoke fallback speed causing met produced descriptions sometimes combined parser people twice
    column binaries wants say express inclusion remains comparison former ensures perl linking escape lock dynamically tables embedded capability
    sections overwritten construct routine lot label got differ copying procedure registered removal append step push chosen raised newly treat
    windows unspecified track rename potential rely helper accessible colon sufficient padding merged seems whenever describe hand tells faster url
    failures actions reverse lead integers screen children direction completion operator locations tested away expressions affected potentially
    improved comes partial reproduce variants digits callback password installing complex series area background far replacement layout consists
    easily author presence disables plain progress applicable safely sequences declaration alternate restore dropped home foo big whatever exceptions
    marks selection significant nonstandard typo saved correspond enabling backwards respect bump formatted union lost exported share prototype
    ignores opens secure credentials lack truncated crt accents little wide units prevents holds anyway convention terminate meant detection inline
    ordering unlike failing instructions pairs cleanup invocation prefixed ever fork affects filled goes replaces sockets high initializes converts
    particularly turned identified begin depth stat owner fudge upgrade steps connected grep compare regression machines backward template breaking
    view recognized mount originally compressed doc hence incompatible ref succeed appended modifications tried leak reasonable reflect pipe head spec
    anymore optimization entirely years downloaded console columns tab thanks retrieved conflicts storing law dump compression fee think manager ask
    initially avoids workaround catch site records traditional conflict differs computed updating dir taking compute compared accessing packet
    collection nested mentioned permits expects giving ability preserve services overwrite guaranteed executing increase beyond breaks implicit arrays
    implies covered infinite maintain terminating unable differently suppress suggested compiling trigger history begins declarations converting
    succeeded walter boot exits disclaimer detail chain redundant identify subset prototypes controls interval choice upper defining opaque closing
    unexpected region limitations almost linker manipulate declare comma email connect die clients skipped among ports node completed outputs octal
    precedence attached behave period situation algorithms corresponds resolved hex maintainer echo dependent generator sends modifies decoding driver
    fall implicitly ignoring expansion slow efficient resolve finally incorrectly usable consistency letters maps indent replacing interest matter
    unsupported receiving retained letter extend tarball programmer mounted soon master fixing packaging guarantee font separator representations
    finding wrap transfer profile chars msg preceding statements dual invoking controlled distinguish backslash servers online dealings insert authors
    circumstances subclass unset convenience blank mailing mandatory requiring fill fast representing encryption kept extract separately specifically
    layer fatal pip signatures solution pointing keywords additions discard bounds belongs primarily cover boundary languages kernels python
    contributors crate login edit pending environments recursive notation minimal effects distributions expanded round accordingly task precision days
    necessarily levels typical validation constraints recognize canonical var sorted configurations showing assuming contact calculate startup kill
    practice destroyed moving inputs dot simplify coding directives power assignment manner sample manage responsible frees impossible locking simpler
    lib moment diff constructor regex submitted overhead uninitialized ownership encode materials quoted assumes remainder recursively finds behind
    overflows web translated abort question triggered counted turns blue lowercase pull coverage compilers container mapped paragraph official aware
    filters situations supposed writable decide disabling determining cleared ranges body prompt alignment repeated onto monitor involves keeps magic
    decode insufficient delay hierarchy discarded helps holding digit performing bar symlinks searches displaying implementing tabs transition commits
    leaks cached hook parses infinity logs bind images indices exclude incomplete nice noted clone typos stops rewrite watch flush duplicated hidden
    couple strip helpful exposed prefer knows ending subdirectory eventually sync aligned scalar consisting timer clock searching mention term
    deletion identifiers owned approach exceed confusing intentionally asked offsets lets analogous fine arithmetic visual overriding counts inserted
    counter modifying similarly connections states supply applying issued constructs notices statically tracking useless anywhere logical streams
    attempting continues year somewhat directive seem segment guess conditional products job favor instructs translate vector live enforce perhaps
    rendering operators utilities mappings daemon referring temporarily advantage detects basis protection installs box boundaries handlers recursion
    huge belong slash medium comparing candidate manipulation respective protected reply receives projects unavailable crashes difficult join
    extracted corruption careful availability non commonly revert day leaving title inherit render emit historical conform design searched treats www
    newlines pretty heap height specifications independently assigning model vendor assign cross conjunction expose managed waits anyone prefixes
    accidentally pick versioned inconsistent ordered collected statistics hosts termination ready conversions imported unlikely preceded inherited
    acceptable underscore contributed inserts increased retry mail escaped answer terminates protect effectively rust privileged interpret stopped
    maintains subdirectories essentially precise indicator endorse dict omit established framework constructed assertion freeing leaves immediate
    timeouts ftp category makefile vary tracker widget typed interactive discussed dead prepended identifies benefit legal reuse spurious inspired
    dictionary developers unconditionally fetch rounded endian understood communication binding existence resolving dev contribution held sleep
    brackets recently scan executables rid stdio strictly asynchronous allocating additionally chunk blocked programming privileges post locked
    timestamps maintenance finished regarding interrupted validate max trace deleting hack forced glob origin foreign download possibility digest
    product unix worked accesses unsafe switches chance robust confused slower hints became calculation whereas terminals prefixing fewer forces white
    skipping engine wrote confusion switching unicode figure vars attempted hashes shipped declares username physical material excluding fits
    convenient act allocates cycle cost clearly avoiding conventions mechanisms uppercase mixed flow operates truncate restricted zeros rendered
    dereference portion tuple maybe critical serial registers distinct traversal saves functional computing caught libs myself colors enforced hooks
    wrapping versioning debian branches procedures garbage ascii builtin alone filtering accurate allocations loops indentation interpretation labels
    interpreter regions came conforms locales anonymous offered tar instruction dist blocking printable middle transport caching bash wrapped analysis
    partially demonstrates highest risk encodings sum unneeded verification lookups evaluate diagnostic dummy someone room decoded repo exec mainly
    clang locks shutdown buggy introduces keeping provider enter shorter swap precisely reliable buffered tail tasks rate falls conflicting introduce
    avoided recorded reject hit rewritten scale specifier controlling escaping subsequently silent destroys relatively guarantees nodes quoting
    capable half interfere modifier packets substitution verified detecting intermediate lots writer obvious mismatch vim hint emitted atomic
    migration protocols everywhere combinations significantly bindings appending exceeds fills namespaces populated iterator front restart certificate
    odd refresh wrappers signing rejected combine rare prepare misc preference yes exclusive optimize spelling relying overview saving commas
    calculated queues merely relied cleaning hang duplicates proposed kinds transparently modifiers pertaining del segfault involved increasing red
    merging trivial spacing counting substituted err parentheses alpha bookworm threading mistake crates alter activated needing bogus frame
    repeatedly evaluates complicated connects auto synonym broke improvement std commented unlimited identity inspect responsibility ship flexible
    registration adjusted simultaneously marker linux underflow sorting lengths late minus holders compliant snapshot optimized questions annotations
    upgrades stripped puts invokes ease locate styles expressed reduces happened touch readability literals carry versus quickly backup loss
    alternatives iteration interaction largest contexts indirect invocations preprocessor initializer stated finish resets suppressed trees exports
    constraint combining goto discards publicity identifying managing appropriately channel moves bitwise discovered satisfy callers van editing arch
    validity hide grant excluded queried fault encrypted corrupted lifetime equals incoming worth outdated computation html afterwards human numerical
    restored accounting quick dates truncation deprecation coming normalized altered measure elsewhere consumed unmodified policies switched filling
    masks offer splitting putting face handy corrected deciding integration computes desirable executes defaulting slot externally five review
    archives zeroes infrastructure align gone shadow assignments wanted interested behalf fonts aka stub explain dispatch floating cut milliseconds
    increases ago scanning administrator opposite fragment overall emulation traffic repeat circular apparently optimizations callbacks world graphics
    redirect processor pop suitability configuring denied mix destroy licenses asking suggestions maintainers caches somewhere responses pre throw
    lambda sharing val loader sensitive inform ancient eliminate cleaned stage chunks cleanups assumption activate exiting counterparts listening
    hyphen triggers intervals expands overwriting consist trusted checksum reverts proxy cat fake affecting violation expired simplified bother
    programmers acts peer relies clarify pure seed renaming suggestion persistent areas plugin clears offers flushing green looked extremely queries
    pixel inherits misleading passwords integrity effort configurable undocumented replies manuals pieces pub templates openssl rebuild delimiter ssh
    reverted gzip sized logger unprivileged introduction square initializing contrast segments individually freely casting strongly jobs frequently
    treatment decision certificates shifted occurrence enclosed subsystem developed prepared ordinary coordinates escapes throughout evaluation inner
    refuses propagate ambiguous drawing completes tuples tarballs delimited absence notification annoying attach res claims pool colons ahead
    understands specifiers lose weak multithreaded media recover scheduling leads reader loads efficiency wheel deallocated bunch weird entered
    selects attacks minutes reduced grammar drawn friends prevented abstract dst hopefully draw superseded packed said noticed refuse api employ
    employed serious closer collections explained consume zone suffixes resolver trust measured claim dangling contributions logged consistently
    continuation corner developer concatenated preventing visibility selecting pos construction approved translating happy databases duration his
    reversed dropping grow relationship contiguous complain compares underscores sufficiently exporting drawable bless sanity concept pathnames
    committed button diagnostics derive quiet opt malformed percent bring embed bumped consecutive serve broadcast impact gracefully resides ensuring
    internals brief facility lowest marking strategy achieve namely feedback resolves asks shut sentence restarted pad bold guide poll entities honor
    association adapt interesting increment incremented specially wording involving achieved absent bottom secret partition took hashing imply missed
    cursor positions obviously accepting bypass reach categories improves comparisons picture triple uncompressed compress welcome shortcut guard
    compiles entity producing surrounding markers verifying cryptography preparation suggest overrun thereof math forcing advanced trouble reliably
    timezone belonging indication placing basically scaled unusual translates prime containers keyboard drivers recommend scenario nearest standalone
    remember closest net accommodate shells pkg adapted went resulted automated plan hiding editor bus assumptions semicolon indexed qualified
    collects serves inclusive illegal encounters flushed dedicated accidental falling tracks exceeded problematic app casts royalty stay today
    carefully vertical nonexistent outline tracing reused selectable ing restores opposed phase pipes substitute evaluated bare division extents
    choices reasonably surface buster meta unrelated satisfied minimize safer reproducible races variety solve strange subclasses reality stray
    corrupt killed braces cipher licensing dumps communicate soft row highlight expires cycles repositories panic derivative destinations stale
    abbreviated equivalents rand dimensions varies idle clearing vice separators ids redirected synchronization filtered tagged highly yields goal
    attention piece overlap tiny mod successive vulnerability regressions auxiliary average calculating upgrading untrusted near examine iterate ioctl
    silence markup deallocation exposes organization ugly traversing miscellaneous enhancements integrated decided gain menu solely explaining queued
    percentage reducing factor told traverse technique pushed unified forget processors duplication transitional resp feel deadlock recommends clause
    lacks discover cleanly timing exchange fragments cpu party datatype harder forever redirection consuming fairly hardening primitives pixmap
    imports notably referencing slice sessions notify exited six presented deletes buffering fourth importing profiles metrics ten pulled installer
    rarely extends pseudo feed formed confuse literally glyphs hashed mac carried maintaining subcommand substring deep harmless clip inverse
    insensitive ran undo erroneous nearly natural computer quality offline refs accuracy collisions counters standardized regexp identically bigger
    capture likewise encodes acquire scratch ciphers parenthesis revised compact adjustments glyph mirror wrongly tracked drops cryptographic leaking
    delivered xml punctuation skips serialization trademark widely slashes priorities clarity wraps installations jump warns approximation primitive
    inserting hides encouraged alongside extraction rounding obsoleted croak privilege trip covers demand triggering nature requesting fetching
    loadable stripping happening recognizes adjacent schemes unlink advice volatile qualifier brought practical diffs closely delimiters recovery
    illustrates edge crashing nesting agreement agreed composed criteria payload arrive interfering clearer prepend versa unwanted proceed raises
    unimplemented receipt cargo resetting informative activation builder bounding customized outstanding draft min combines tweak plugins entering
    formerly collect signs forwarded production delays smallest deterministic incorporated adjustment life expensive obj superfluous simplifies zip
    upcoming suspend packaged dangerous strong artifacts backslashes attack transformation notable scenarios positional subprocess sparse essential
    towards signifies domains substitutions breakage monitoring assertions calculations existed pipeline arrives agree indexing refactoring
    highlighting customize epoch reflects sake connecting horizontal cancel edited declaring shares tied deemed unrecognized commercial unload
    decrease apart holder believe saying governing trait alphanumeric busy recommendation carriage threshold nobody foreground cookie establishes
    debugger variations efficiently seek malicious improving ported immutable grants upgraded month specs meet invisible informational batch
    complexity iterating temp cope formatter segmentation tweaks dispose concurrently textual thought providers picked advance indefinitely
    discouraged chains insecure talk indexes abc trap notion manifest refactor closure salt guidelines friendly indeed concurrent technically helpers
    beta mess bin sizing lexer copyrights correctness revisions reload separating enhanced associates backing numbered collectively enclosing volume
    transparent abstraction extracting interrupt swapped splits solid numerous somehow clipping salsa descriptive span mind downstream sensible
    reaches finite pack drive bracket great unusable quit rework consumption quilt allocator querying age transmitted coded delayed arising retrieving
    unlock consequence migrate numbering arrived trick terminator leftover thousand superuser listen tcp globally subroutine homepage bitmap knowledge
    conditionals unaffected ambiguity github apps regenerate overlapping unpack consult mounts dumped transferred considers contribute despite
    documenting community verbosity linear prompted triples comply swaps manipulating traverses treating remembers activity microseconds merges
    unreachable flushes inconsistency graphic eight intent fetched everyone altogether toward uri extensive mutually scans assembly obscure ended
    leaked warranties permanent roughly hinting mentioning relocation dumping insertion supplying checksums resize lazy exponent suggests
    unnecessarily expecting semantic bootstrap stubs abbreviation graphical journal continued alphabetic detached reflecting validated outer prompts
    preparing establish conditionally mistakenly nowadays delta unreferenced definitely pixmaps expiration choosing notifications timers blanks resume
    conventional extending browser facilities modular ordinarily representable paragraphs examines annotation vectors positives rectangle deprecate
    meanings hours dots superset trim reachable frames edition symmetric continuing elapsed accordance concatenation registry threaded draws managers
    quota statuses aspects addressing binds identification incremental readers abbreviations secondary normalize occurrences equality multiply shape
    observed makefiles led incompatibility rectangles headed restrictive reserve relation networking flexibility wire populate damages distinction
    distributing viewed newest stricter constructing interference backport elm unpacked forked aborting layers learn ethernet deliberately mixing
    speeds indirectly looping play discarding thrown viewable gnu speedup expanding subtle arm patched supplementary conservative issuing folder
    limiting renames structured audit trunk nevertheless black acknowledge appearance distance crypto graph intact aborts expense opts clash scheduled
    hour approximately matters survive nanoseconds verifies checkout consulting authorized deferred encrypt unquoted grouped traces guards roots
    incorporate porting slots canceled heuristics indented variation angle latency parents duplicating expire arbitrarily adjusting suppresses
    developing hello specialized omitting sorts badly shipping seeing decodes pat descent clipped antialiasing placeholder authenticate suspended
    desktop validating wider families interprets continuous sees worse ext bundle cruft correction border endless sock endpoint introducing collecting
    networks transmit agent blob snippet counterpart eliminates confirm ourselves smart inverted preserves mismatches disallowed excludes rebuilt
    theory aid excessive stands acting cleans candidates grouping slight consideration ratio inconsistencies outputting overly emulate propagated
    conforming designated honored explains dirty facilitate shortcomings redefinition mitigate predictable decompression restoring stuck unclear
    thinking cvs hacks transient gave granularity stopping disconnect route scanned wishes emits amounts measures heuristic robustness truncating
    classic benefits operand stays seq workarounds unresolved replacements publicly tutorial hole acquired restarts daemons zeroed cell shorthand
    reordering assist accompanying liable selectively whereby stats dotted reorder excess unfortunately encourage aggregate polling nasty evaluating
    simplification promoted urls doubly turning backed transformed assigns paste highlighted miss emitting book heavily cleaner swapping reusing
    experience recording exercise sep bundled globals extraneous booleans retries bandwidth reboot preserving authenticated deals timed entails sid
    tilde anchor accounts manipulated losing rewriting addressed checker delivery consequences multiplication regard assembler collision exclusion
    complains contributing reduction unaligned lint merchantability distinguished transitions letting handshake website personal largely integral
    irrelevant sequential exhausted submit operands forth interoperability considering demonstrate parsers optimal classification widgets ideas
    encoder acquisition barely launch encounter suffixed constitutes decisions periodic scaling concerning slant divided rationale regenerated
    iterations fed examining thereby denotes entropy eliminating visit erroneously decoder bail org occasionally forwarding annotated embedding
    propagation popular simplest foundry embolden claimed disallow longest aborted growing backported enumeration appends unconditional exp opcode
    straight perfect cosmetic callable subwindow accessors brings dereferenced carries reflected relating video isolated exclamation news credential
    outgoing ancestor thin frequency deallocate affiliates behaviors months intentional folks mismatched releasing noting fitness unify formula docker
    downgrade derivatives wherever majority fractional disappeared randomly linkage models schema obsolescent writers focus atomically simulation
    entirety texts ascent precede digests permanently actively capacity workflow attacker constructors inheritance confirmation sequentially intention
    vulnerable mips sparc intend floor fresh respects hanging improper rsa streaming forgot segfaults reverting refactored typeface traits
    transmission pause respond interactively whichever stability periodically dereferencing officially setups perfectly involve discovery
    incompatibilities proxies concerned examined prohibited stages downloading pager complaints awk tricky scheduler isolation penalty provision
    becoming appearing lexical denoted apparent imposed asserts relocations divide totally presumably win paper gather normalization grab rejecting
    mentions retrieval parties inferiors bullseye synchronous flagged killing transaction modulo pushing schedule interact possibilities destruction
    super spawning prone clarified indicators uniform walk chapter sole wasted junk dated owns sites rows serialized notified rejects answers
    unreliable footer toggle customization mangled dies equally complement frozen uncommon decryption preliminary forgotten computations sentinel
    resultant theoretical contract preferable advised implications purely asterisk erase joined weight nonempty predicate hyphens absolutely associate
    placement supplies exponential endings transforms redefine analyzer scratches worldwide spawned monitored crashed uninstalled fingerprint
    semicolons retains snapshots geometry pretend introspection unmapped pointless raising analyze prematurely invalidate cluttering iterators
    influence exhaustion instantiated registering uniquely prefers samples ultimately opportunity directed publishing shifting unintended synchronize
    conformance patching universal exceeding copyrighted inadvertently entitled proprietary caution retrieves administrators serialize subsection
    snippets overload telling greatly instantiate resizing seeking accurately skeleton completeness characteristics colored principal concerns
    activities serviced semaphore adheres shebang certainly intersection overheads considerably dereferences subroutines spotted anyways mounting
    capital diagnose restricts targeted benchmarks keyring complaining machinery recipient compressing remarks localized provisions retransmitting
    composite reserves accompanied preferences understanding selector rebuilding inefficient concern disappear transfers repeating passphrase
    establishing generators redirects profiling encountering sleeping suspect overwrites authority planned violates bugzilla exclusively inappropriate
    unfortunate revoked eliminated guessing bumping knowing disconnected deliver explanations interactions correcting prompting rewrites solutions
    benchmark scalars reloaded uploaded viewing printer multiplied datagrams aliasing blindly unpredictable negated unexpectedly optimizing besides
    compresses improperly enhancement decrement straightforward picking originating locating alternatively shorten violate mirrors relocatable suffice
    historically simplicity multiples unlisted unnamed touching heading extracts varying accident shadowing redefined uninstall underflows deletions
    inactive manages exploit estimate differentiate pulling continuously compose decides fraction lacking decompress discuss resends recipients
    yielding nightly configures strength utilize alphabetically transports derivation decreasing interpreting labeled catches expectations realized
    forbidden clobber converter quotation expansions usernames historic synonyms scripting obtains reliability clashes partitions governed channels
    retrying reaching launched synchronized powerful develop adjusts recognition initializers untested distributors central reloading interrupts
    suppose briefly hierarchies shallow negation perpetual shadowed measurement pressing computers decrypt subscribe acknowledgement substituting
    impersonate alphabets earliest separation acquiring corrects prepending terminology underline secrets revocation tweaked touched mathematical
    article transformations unfinished necessitating intermittent firewall pressure bounded countries randomness enhance differing chooses initiated
    builders enumerate unhandled permissive emulated subcommands listings appreciated controller exposing accumulated periods settable forwards
    capitalization suspends demonstrating fastest subtract extreme originated zeroing redundancy fetches mangling unlocked bringing decompressed
    targeting aggressive unchecked harness premature recommending proposal reorganization speaking scrolling movement violated recreate advantages
    simulate endpoints routing transferring synopsis remained restricting qualifiers renders persist awkward portably instruct consequently
    expectation informs recompile accomplished attribution opcodes beforehand reorganize unreadable relocated believed compound consumers amended
    proceeds surrounded simultaneous suitably unpacking superficial overloaded restarting resized elaborate engines indirection intervening folding
    calculates backups integrate practices uniformly experiment rearrange cancellation substantially plainly solaris misplaced remnants fuzzing
    synchronously hitting advertised probability advertise browsers destructor consumes creator aggressively talking classified uncompress
    redistributed reworked powerpc pedantic reposition uninitialised liability regressed undeclared inhibit magnitude naturally cancelled captured
    foregoing derives privacy artifact unversioned adopted accumulate kilobytes inaccurate exercising alphabetical fulfill cluster forking recovered
    proceeding reordered shortest business onwards noticing unencrypted backtrace positioned authorship internationalization stating deadlocks interim
    misrepresented finalized undesirable authoritative forcibly retaining utilizing rotation membership dividing unsuccessful prohibit constrained
    cloning coordinate highlights committing migrated catalog whatsoever removals destroying repetition hacking decorator translators analogs
    initialisation backspace shortcuts asynchronously depended presentation receiver repeats stronger influenced respected monitors vulnerabilities
    stretch crafted usability fundamental initializations annotate demonstrated concatenates subnormal chaining prominent encrypting firmware overlay
    comprehensive concepts downloads bootstrapping internet contrary beneficial promises backlog descendant sampling megabytes boilerplate mirroring
    overlaps needless subtraction frequent concatenate unambiguous sentences dictionaries similarity omission tolerate unblock overflowing discussions
    traditionally communicating monotonic augmented augment footprint activating suppression negotiation thousands suffices diagnosed superclass
    consumer finalization disjoint insertions revealed enforcing recognised screens unmount calendar uploading doubled archived throughput baseline
    refused meaningless packing pressed principle directions daylight ancestors interpolation considerations bytecode increments digital violations
    submitting toolkit oriented logarithm linkers speedups translatable clarifications borrowed injection rewrote joining simplifying untouched
    relaxed remotely passive ephemeral resident logically sandbox prerequisites familiar consolidate confirmed subscript employs scientific carrying
    volumes walking occurring bracketed investigate determination inspection readily idempotent reproducibility invariant acceptance overruns
    redefining suggesting lexicographic plugged relations sourced offering finishes companion unlinked capitalized inaccessible international enforces
    masking cookies willing optimum subprocesses covering complies retried wanting estimated transactions multicast regards inability unloaded isolate
    surprising slowdown announce descendants somebody trailer asymmetric blacklist neighboring questionable helping rejection formatters prohibits
    reproducing catching trademarks packagers technology unbound logfile approximate canonicalize acknowledgment maximal discipline anchors presents
    million substrings reallocation bypassed weights localization preprocessing initiate compressor multiplier functioning justify indeterminate
    illustrate legitimate disposition nontrivial overloading preview prepares clauses worthwhile reproduced incidental trimmed emulators backports
    occupied tagging techniques shutting inspected gathering composition nanosecond arrange measurements transforming efforts placeholders descending
    stacking redirecting uploads incrementing suspicious redistribution exhaustive happily editable reallocating clarification jurisdiction vendors
    honoured resumed importantly rearranged reconfigure gigabytes unofficial analyzed lightweight administrative stacked attachment country approaches
    aforementioned synthesized subsets autodetection offending credits eventual compromise recreating balance pluggable migrating unlocking deriving
    discusses unbuffered unintentionally serializing sanitize signaled borders guidance acceleration distributes defects bashism intellectual courtesy
    shortly universally truncates ideally deactivated stateless queueing undesired handful wishing environ permissible unallocated occupies
    fragmentation employing scrolled hardwired headings enclose notifies intrinsics savings greatest national easiest realize unbalanced trimming
    appendix completing repositioned presenting dispatched chasing doubling formally clarifying consequential droppings listener reinitialize stanzas
    proportional extensible permitting aliased datagram delegate attaches activates valuable interferes backporting altering recommendations
    exceptional buttons incorporates bitmaps unmatched codebase constitute thereafter damaged abandoned numerically synonymous freezing deprecations
    bookkeeping throwing figuring scanner dependence reformat reviewed echoing shadows clobbering converse inexact reformatting freebsd sanitizer
    customary auditing outcome inferred encapsulation negotiate syntactically measuring ongoing unmounted successor imposes inspecting deployed
    barrier recognizing hierarchical symlinking contributor virtually installable concrete probing rapidly harmful instrumentation misspelled
    electronic reviewing submission pipelines believes surprises thoroughly translator clutter grabbed blessed negatives obligation exploitable
    posting overhaul encapsulate importance spellings estimation traversed chained attaching organized discovering upwards supersede natively
    finishing adapter generalized bundles terminators unlocks comfortable allocators fragile internationalized infringement expressly excessively
    distros symlinked flavors classify advisable feeding strategies unqualified stealing visited semaphores precedes supersedes reformatted offload
    observe shrinking functionally incorporating contention invalidated parallelism alphabet interleaved suboptimal circumstance handing operated
    excellent decrypting rudimentary dubious breakages serializes singular promise analyzers mutable instructed delegated ascending horizontally
    layouts ensured connectivity refreshed buckets reception superior authenticating protects destructors delimit fingerprints enforcement advisory
    inherently untracked elevated assemble automate qualify doubles inclusions toggled distinguishing smarter tolerant arrangement quicker detector
    predicates unacceptable decompressing inheriting comparable meantime unsuitable branching rollback nonsense discriminant rewinds incurred
    hyperbolic associating restructuring irrevocable eligible seeding commentary longstanding regularly perspective interacting passphrases
    communications conflicted parameterized protections figures quietly mirrored encapsulated siblings separates needlessly inactivity clobbered
    satisfies balanced converters modulus confuses malfunction correlate unmaintained unaware occasional anchored successors solving initialised
    extensively unbounded generalize guarded markdown android patents forbids histogram synchronizing gateway administration canonicalization
    enumerated reverses accomplish randomization presently commenting slowest ancillary instantiation changelogs prerequisite decreased sophisticated
    advances respecting predecessor loaders palette subtracting transitive positioning regarded redirections concurrency surprised asserted quadratic
    unreleased government bypassing mailbox deactivate explanatory transitioned ingress shortened announced replicate customizing signaling scalable
    rolling underneath governs factory resemble ordinal invented gradually collapse sibling decrypted dispatching bypasses typesetting deflate
    informed inversion transparency difficulty protecting changeset company deprecates troubles dispatcher pathological jurisdictions licence
    betterment humanity cursors lookahead microsecond responds emphasis labeling affinity deployment multiplexing abstractions relocate alignments
    subscribed accounted caveats negatively cumulative currency assembled chunked consolidated mixture divisor arrival resilient publication impacted
    composing opinion completions iterates seemingly elimination noticeable indenting inconsistently ternary reimplemented misaligned unwinding
    shields severity defaulted overcome negotiated succeeding intermixed committer unicast mantissa distinguishes watched awesome circumvent denoting
    recreated matcher redundancies reporter afterward yielded discriminated silences painful chances reinitialized multiplying intrinsic notations
    optimizer trivially bidirectional validator privately surrogate retired backtracking responded tangent uniqueness leakage consent overlong
    readding rebooted orphaned pruning billion overlooked vertically rotated disappears tightly therein complained serving artificial contacted
    reminder feasible canonicalized physically mitigation runnable workloads seriously emulator concatenating mistaken sandboxing predict suppressing
    advertises cryptographically environmental misbehaving compensate reveals housekeeping jumping outlined interacts illustrated atomicity unaltered
    designate analogously capturing disallows ineffective navigation complaint screwed elliptic reversing theoretically pollution emulates painting
    mathematically reorganized exercised prepackaged regexps unenforceable relationships spelled collide framing constantly adequate relates
    negligible lowered triplet delivers monotonically postfix spreading arranged plumbing glitches streamed diagram delivering checkers guessed
    examination mainline summarizing incrementally meaningfully normalizing uncompressing equivalence synthetic cryptic resuming origins grepping
    organizations investigated construed maintainability oversight factoring workspace subtype programmatically unclean enqueued guesses
    unauthenticated confirms cancelling personality recompiled disadvantage unintentional propagating getters paranoid encapsulates stateful collector
    forming indefinite coloring gzipped mnemonic imagine nonsensical syntactic debugged symmetry disconnecting autodetect legitimately maliciously
    investigating demonstration summaries benchmarking hazards promotion collapsed validates garbled hyperlinks forthcoming initialise loosely cheaper
    backtraces subversion tooling conveniently preferably unnoticed announcement hosting identities unloading booting resolutions ceiling
    representative archaic gratuitous deprecating honoring automation recovering supplemental intuitive enlarged compilable mandated utilization
    unlinking standing deferring prediction equivalently interpreters unrecoverable certification centered degradation timings practically mismatching
    generics reallocated mandates discrepancy reportedly overflowed zombies escalation consensus singleton coefficient exponents alterations assorted
    restructure tighten reformed factored closures idempotency individuals smoother cancels delegation emission rebooting clusters firefox reversible
    coordination fragmented sometime unrestricted transmitting trusting listens reusable urgency surprise rebuilds responder fractions repetitive
    undetected persists discourage conversation statistical intervention subtracted circuit markings inherent concise selections dialect watching
    unquote delimiting focused hundred decoders quotient discussing collapsing radians unwrapped interruption signify visuals insufficiently
    optimisation finalize deliberate spotting flatten reasoning behaving coefficients prettier buildable disclaims alleging enforceable disclaimed
    counterclaim openbsd ecosystem uninstallation lexicographically granting resumes inhibits toggles crucial insignificant injected operational
    tunneling divides launching programmatic accumulating phrases ultimate widespread analyzing likelihood keyboards transmits originate topology
    populating unavoidable quantities exposure ambiguities parenthesized mishandled keyserver gathered capitalize implying outermost initiates
    fulfilled erasing investigation proposing scoping exhaust sanitized accelerated procedural corrupting hundreds encrypts remembering specifics
    printout dispositions research orientation trickery apostrophe ridiculous statutory followup simplifications reintroduced collaborative happier
    uncovered styling confess cumbersome introspect preload writeable susceptible pinning printers syncing wireless originates graceful securely
    declarative assembling enqueue quantity trapped optimizes rightmost consoles exponentiation collation multiplicative sensitivity recognise
    disconnection repeatable classical decrements spanning tolerance aggregated multipart intercept degrees browsing shareable bundling quitting
    sequencer meanwhile resistance unhelpful interoperable atomics implication typecast english complying reputation harmonize obligations mozilla
    conveyed formulas compensation participate sourcing regeneration precaution asserting anybody intends millisecond violating usefulness reinstall
    discoverable tentative century wherein verifier classifier linefeed unwritten pretending selectors outbound selective impression clickable
    remembered indications dimension checkpoint massive difficulties signalling alternation distinctions archiver reproduction considerable patience
    halfway dramatically substitutes hyperlink clicking defunct lexically trapping agreements modifiable compositing frameworks confidence vestiges
    criterion bashisms negligence institute subtest syntaxes backgrounds inheritable integrating disclosure presses disclaim visually emergency
    resembles ranging designing extensibility irrespective realistic attributed readiness coalescing allowable tighter maximize adapters achieves
    prepends prioritize registrations diversion diverting autodetected appreciate captures clipboard tickets interprocess misuses favorite yesterday
    ellipsis compilations pasting constructions accessibility magically challenge supposedly unprocessed claiming indents imaginary unreasonably
    unhappy motivation intending pseudorandom animation publishes withdrawn delegating artistic reimplementation indemnity sysadmin litigation
    hereunder backticks propose sentinels unclosed resolvers streamline recipes residing biggest codename evolution rotating remapping establishment
    neutral preferring interleave correspondence unauthorized surplus thresholds interruptible diagnosing deduced tunneled typographical avoidance
    removable additive locality unmanaged clamped subsystems advancing ampersand responding inhibited restructured uncommitted permutation coincide
    answering abilities armored satisfying performances manifests thorough exhibit staging expiring wasting trampoline disassembling accelerator
    resumption resistant cutting unprintable speculative encoders recoverable overloads omissions reallocate hypothetical playing cascade
    reinitializing behaved reliance gettable diagnosis misspellings acknowledges forgets infringed predicated grammars infinitely subordinate
    unplugged pausing schedules templated drastically downgrading destructive journals underlined condensed degrade negates remotes executions
    debuggers simulated learned randomized voluntary inaccuracy charged summarizes minimally delegates answered reopened authorize deadline greeting
    acquires unregistered disturbing leftovers narrower percentages weekday exclusions signalled amongst decorations workflows emptying customizations
    comprehension optimised quarter parallels conclusion synthesize cardinality mysteriously pollute clobbers measurable invalidation regress stoppage
    royalties endorsement javascript beneath orthogonal watchdog downgraded tainted unassigned broadcasts categorized hostile profiled systematic
    leftmost symptom drawback subdomains barriers collating popping repacking synchronizes creations preallocated everybody adaptive preparatory
    reinstate conceptually intensive marginally runaway disambiguate reductions reconstructed superseding decompresses volunteers hereafter viewers
    interpolated porcelain movements weirdness polynomial squeeze penalties highlighter enumerations demanding visiting mutated tokenize constrain
    discretion testers accelerators narrowing importer convinced spuriously lengthy obsoletes voluntarily robustly magical overlapped folders
    sanitizing mishandling multithreading invasive adoption goodwill invariants partnership tinderbox mysterious editorial interfacing coercion
    mutating iterated soundness bearing lingering flattened resolvable cascading lifetimes dequeue decremented exponentially learning queuing
    reconfiguration tweaking misbehave surround pertains misinterpreted numerals controllers notifying inspects midnight italics squares topmost
    recompiling aggregation summarized abnormal alternating balancing classifiers shaping resizes interoperate discovers conversely variance
    reconfigured customizable layered blacklisted horribly freshly unblocked precomputed misconfiguration subjects clarifies messing replying
    inappropriately stepping launcher remapped parallelization crossing recompute analyses inconvenient precious emulating lenient revisit planning
    academic probable confident moments subsumed recompilation misused setters proposals unifies sanitization flakiness openpgp reintroduce sponsored
    incidentally ourself parametrized crippled texture instantly progressive transitioning blinking deviate hibernation tunable colorized presumed
    descend arriving multipath prevention requisite orthography confined archiving summarize multiplexed indistinguishable diverged nonetheless
    contributes gathers scalability successively corruptions manufacturer confidentiality downwards provoke reservation pairing invalidates injecting
    semantically downgrades payloads troubleshooting arrangements utilizes experimenting repaired syntactical clashing accelerate flooding emphasize
    evidence coupled worrying agnostic diversions structural repacked training corrupts compressors unordered interpolate interchangeably spinning
    determinable cycling uncomment printouts safeguard acronym generalization distributable colours reworded accented minimized grabbing defensive
    nonfatal controllable exploited commence prototyped parameterize dissemination creative redistributing brokenness unification bailing suppressions
    infringes appease redesign monolithic tidying musical chunking renderer backtrack centralized windowing brevity interpretations margins suspending
    routers neighbor unsorted factorize suddenly exchanged initiating remount breakpoint touches sectors speeding blanking magenta liberal organize
    disrupt undoing recycled significance propagates postscript manipulates classifying minimizing tabular replaying unshared grammatical editors
    listeners catalogs aligning experiments manipulations guarding postponed prevailing accompany disassemble explore reproduces preparations
    occasions falsely navigate spending mechanical predates chromium impacts automagically behavioral equipped continually sliding colorize unsound
    polished permute terrible reviews sufficed persistence competition sanitizers runners redefines confirming institutions disagree chatter presets
    locates battery detaches influences awaiting packager quantum definitive admittedly attackers unrecognised grained isolating technologies arranges
    memberships preallocation symbolically reclaim deficiencies strangely shuffling tunnels universe munging partitioning unprotected approval
    exploits confidential forcefully modeled subgroup detaching disassembly traversals unfixed classful weighted heuristically scripted oversized
    informations unconnected flipped toggling understandable directs disassociated adequately regenerating instrumented geometric benchmarked freedom
    matchers rerunning associative clamping colouring decoration illustration unambiguously addressable prefetch eagerly excerpt suspension subproject
    interchangeable justified retroactively usefully downward caption legally shuffle producer inflate reinstated preexisting localisation
    rearrangement inference imprecise denominator denormalized standardize announcements tightens instantiating existent distances waiters modernize
    patented conditioned incompatibly neglected misspelling refinement phrasing arguably copyrightable importable overhauled prelude throttling
    persistently powering supervised misconfigured artificially networked interior congestion carrier triplets regularize outlines populates relevance
    demands recomputing reclaimed subfields trailers rectangular subscripts appliance featuring interleaving calibration pertain dequeuing enumerating
    ownerships reboots replicated firewalls complements changeable incredibly advantageous authenticity renumbered exhibits incantation tolerated
    refinements porters downside degenerate chronological recordings inflated workers necessity burning distortion exercises participants massively
    monochrome recalculate laptops unattended engineering refreshing curious relayed stylistic decompose scattered reprinted refusing repetitions
    quieter insists corporate renegotiation stipulates characteristic coherent reopens moreover achieving pertinent accumulation recursions blinding
    settled fallible relicense convoluted instrument licensee horrible redeclare fallout shebangs ignorable canonically preconditions rigorously
    normalizes participation surfaces distort publisher adaptation decomposed powered brightness installers piecemeal underlining augments
    disappearance intermediary territories identifiable backtick histories alphanumerics abnormally proxied attachments uninterpreted unpopulated
    badness complicates reaction lockups complication intelligent informal anytime decline recognizable automates refrain designation reloads
    latencies reconstruct contacting controversial blowfish reporters plethora divisible proxying messaging classifies reinitialization shortening
    retransmission multipliers deactivates statistic decrementing symptoms disallowing signifying supervision assistance preloading facilitates
    simulating deviation borrowing unimportant informing enumerator conduct purging embodied unrolling tedious authored overlays sitting bloated
    nonstop decorated rearranging transcoding elegant shrinks commons plausible objective introductory diverse labelled exhausting recognises
    multiplies abusive inverting integrates kicking misleadingly inquire handshakes refined unpatched estimates mitigated projection wasteful
    relinquish discontinuous misnamed spreadsheet hijacking upstart issuers definite meeting disclaimers expenses rational madness analogy noisily
    daemonizing rephrase relicensing promised lawsuit unformatted affiliation ligature untranslated lockstep linguistic science demanded decouple
    generically localize communicated bridges masquerading conceivable programmed alternates logarithmic authorities unresponsive induced
    participating intercepted scoring decreases untyped standardization convergence compulsory lightly signers journaling checksumming persisted
    unmounting elevate algorithmic suffers elapses mnemonics schemas segregate foundation flavour uninteresting disregarding optical assured abandon
    revising deactivation reproducibly designates optimistic silenced anticipated mishandles dialects keystrokes expressing simulates recalculated
    discrepancies flicker contradictory profiler minimise distributor architectural hypertext pristine designator promptly botched statics collectors
    painted inquiry compaction oddities screenful staying interdependencies inaccuracies freezer sensibly artwork progression communities reactivated
    certifications deselect splitter degraded careless motivated temporaries stapling stringent challenges systematically hardened impractical
    inexpensive reconstruction unrealized revisited haystack excepts ellipses peculiar chapters inferior hyphenated warrants unwrapping revisiting
    sourceforge competent allegedly culture figured reorganisation adherence opinions keybindings personally disagrees growable pythonic vestigial
    disruption practicable enforceability pseudonym wayland revoking negotiable twiddling crasher observation numeral donated scrollbar withdraw
    spinner adaptations sponsorship blacklisting renderers typecasts interpolating idiomatic differed centralize recycle parallelized uncleanly
    uncaught delaying standout communicates finalizing obeying ancestry tampering compete renewed innermost servicing linearly pretends multiprocessor
    accommodates topological distant noticeably audience ambient mishandle pitfalls guideline coalesce workload visualize imperative complications
    friendlier experts durations mitigating fullest plymouth essence subtypes nowhere useable matrices exhibited slowing lowering connectionless
    responsive utilized furthermore abbreviate himself interspersed tolerates countermand recovers rewording insight cautious workings observable
    correspondingly iteratively preprocessors insensitively outright articles gratitude similarities conclude associativity pairwise relaxes
    negotiating unreproducible consisted exporter polluting optimisations redrawing renumber unsatisfied deallocates refactors obscured reconnect
    contradict traversable flipping reallocations defective branched migrations refreshes reactivate exposures nonrecoverable distinguishable unblocks
    formulation synonymously replaceable political cofactor obligated coexist reimplement prospectively fatally substance possessive society welcomed
    divisions uncontrolled sponsoring extractor disappearing bothering rearranges realistically overkill bookmark bitstream licensable contributory
    decades employees confusingly anthologies leverage generous spellcheck hygiene netscape panicking flavours lossless tightened offloading
    reflection certify subjected preferentially programmable weighting irreversibly subdomain octopus asterisks fitting terabytes collective unmounts
    disconnects tailored conclusions uninstalling emptied comprise acknowledgements subtracts flattening credited disassembled misunderstood repairs
    milestones canonicalizes relational imposing bottleneck regenerates gratuitously checkouts brittle mailboxes decipher exploring recomputed
    moderate synthesizing abusing marshalling differentiating reproducer succession deflation finders crossed negating sidebar assemblers exchanges
    evolved fortify organisation trustworthy undergone varieties initialises revocations photographic undetectable bracketing forgetting conducted
    numerator dithering sticking rearrangements belonged continuations increasingly slicing modernized fundamentally devised microsoft tooltips
    fortunately bootstrapped verifications invalidity enjoyment detriment illegally indemnify punning slowness decorate provisional venture
    nonexclusive strictness comprehensions serialise understandings consented literary tooltip conspicuously periodical markups distracting disposal
    cosmetics beginnings dramatic defense autocompletion population anticipation stabilized unresolvable encapsulating subscription uninstallable
    underlines polishing descends neighbour enterprise bookmarks department diamond glossary keystroke spoofing discrete dictates jiffies broadcasting
    enlarge watermark prioritizing reinstalled starvation silencing capitals corrective experienced launches sysadmins election keyservers iterative
    halting accumulates constituting watches freezes intercepts maintainable guaranteeing preloaded colliding unverified applicability expresses
    sixteen stalled competing stashed scissors marginal progressing computationally checklist unlucky converge analyzes disregard disassembler
    decorators equation survived compactly contextual hackers inquiries interchange desktops simplistic complementary datafile presume interrogate
    sporadic stabilize tricked cardinal trickier reinstallation conducts invalidating misnomer retrievals depicted conservatively organizational
    resorting overlook anticipate triangle minority bizarre initiator baggage cooperate scatter redefinitions motivations matured envelope ligatures
    chooser equitable endlessly reviewers irregular adventurous factorization euclidean streamlining misunderstanding fixable spanish testable guiding
    belatedly indispensable gazillion dataset fixture relaying reselect spacings scissor perceived smashing monolith evidently misprint unpadded
    responsibilities pursuant checkbox drafted derogatory demarcate sponsor nullable misalignment forgiving indentations religion designs
    specialization postpone russian customs abstracted empathy notebook disturb deviates remounted sealing promiscuous customer decimals professional
    footers advertisement reachability audited disciplines clustering corners superscripts interchanged parallelize whoever resembling territory
    sandboxed coalesced effected webpage experiences massage diagrams restoration illustrating consultation transcript estimator reserving annotates
    introspected incarnation masquerade authenticates incorporation compromised notifier supplement reorders prominently abbreviating dependents
    constituent unequal conserve prototyping drastic orderly summing discontinued beginners unpacks displacements reassigned effectiveness rewound
    redisplay aptitude heartbeat unparsed denying importers supervise precisions clicked inquired chopped leaders amendments permutations blowing
    generations lighter attestation culprit factorial detectable performant analyse broadly italicized weakness cathode phosphors depriving
    multithread oversize quantization inefficiency incident seamlessly intensity diverge accumulator faulted proposes coherency contemporary
    speculation misfeature misbehaves harmonizes playback reseeding granular unrolled interests disparity someday starving cyrillic prefetching
    unwarranted placate affirms irrevocably contemplated promotional insisting factual profits embodiments sublicensed thereto integrators
    autocomplete federal bogosity unifying thankful defaces retracted byproducts obliviously mystifying largish culprits statical provably fixtures
    gradient centric globing mileage consonants corporation contemplating weaknesses thickness revamped lifespan dancers engraving geography fixation
    apologies designer engineer preservation obsolescence reversion dragged grapheme normalizations enormous chinese downsides streamlined blanket
    welcoming unblessed comprised backslashed logfiles timespan declines subfield colorization oblique overuse borrows sampled proportion commences
    commitment exploiting handshaking superscript exceptionally retransmitted verdict backwardly minimizes weekdays transliteration philosophy
    progressively station standardised partitioned deterministically enhances qualification resizable mimicking unconverted inevitably negotiations
    invention correlation dequeued intelligently rehashing rawhide secured unlabeled destined inverts approve severely regulations categorize vanished
    tokenized impacting surrenders recalculation verbosely referent detectors cheaply contacts incomprehensible summarises hijacked paradigm relaxing
    pointlessly wholesale unbundled contended unpaired outputted detailing preempted interrupting typeset transposed opportunities searchable
    preallocate scraping scrolls originals optimise bulleted gleaned annoyance exportable foreseeable squashing reschedule gravity promoting
    deviations playground overruled incapable ambiguously evident exhaustively modeling subpart externals validations functionalities disadvantages
    variously reopening nomenclature nameless retransmit cultural multiplications surrogates vaguely syllable grossly capitalisation substantive
    trashing wishlist validators abandons likeness transferable poisoning reconsider citation narrowed resurrect relicensed enhancing uniformity
    judgment supportable tolerating avoidable theorem unexpanded satisfactory typography hesitate keybinding affiliated scrollbars screenshots
    reworking permissively infinitive italian exciting undecorated arithmetics viewport mislead pamphlet cinematographic topography folklore
    rebroadcast assimilated lecture encyclopedias recognizably choreographic declaim fixations administers lithography prejudicial mutilation
    performer cinematography phonogram phonograms sculpture musicians technological entertainment recitations singers photography mutilate pessimistic
    commercially linting strikes flickering reconfiguring underway marshal dependant terribly unsized troublesome miscounted detective railroad
    constructive bailout interactivity reassign favored fairness untagged initiation reacting regained contiguously consults experimentation
    adjustable perturb opportunistic confinement scrubbing gaining excepting modelled occasion expirations squashed definable advises adversely
    repertoire reinstalling inequality clustered floppies skeletal progresses hierarchically transitively revalidation qualifying recompress
    downloadable conveys deflated extendable smoothly reclassify millions catastrophic replication throttle inadvertent fiddling sequencing constrains
    enrollment administer authenticator experiencing classed prioritized associations pronounced annotating participates bothered undergo diverted
    automating bitmapped committers manifested redoing possess vectorization textually creators wraparound replays emphasized differential directing
    peeking tabbing temporal newsgroup concludes suspected reapply adapting leadership futures unpublished complemented handwritten independence
    mebibytes prologue patient repositioning ampersands legible forgery boldface wonderful reversal cluttered tempted countdown literature digging
    consolidates tailoring density standardizing configurability secondly composited emphasise opacity contrasts rectified supervisor rewordings
    nominal breaker replicating customers mathematics diffing pronoun tolerable macintosh undersized misbehavior swallow overtly contravention
    consents rescission ineffectiveness surrendered infallible swallowed polarity stapled paralleling structurally winning uncommented normalisation
    innards trashed stemming bloating renumbering pickled kinetic fruitless resurrection localizations unspecific hygienic holdback leaping screener
    encryptions breakaway straighter inquiring triplicated prattle parfait multicolumn equations infamous rightfully payment coroutine slipped
    deallocating findings stimulate dragging feeling reworks detections uninformative diacritics authorizing phasing apostrophes weirdly pictures
    hackish algebraic quantifier proving umbrella attributions torture subwindows imagery respectful unwelcome conventionally originator authorizes
    hibernate estimating certified instantaneous announces governor synchronisation landing exchanging fetcher disclosed mediation pervasive
    complicate bluetooth eavesdroppers megabyte takeover inefficiently supposing comprises precursor preconfigured inclusively recycling emulations
    subsequence incompletely reaping irreversible orderings senders receivers inbound succinctly breakpoints revealing replayed batches headroom
    registries inverses inadequate acknowledged abstracts exhibiting offloaded flooded driving overwhelming healthy mandate grounds approximated
    penalize concisely bottlenecks accompanies prioritization resynchronize suffered deployments flagging guesswork overrules synchronised focusing
    disambiguation charges certainty interpose relaxation principally triangular ergonomic hotspot cheapest sniffing faithfully rootless coordinated
    unabbreviated imperfect limiter unextended interworking prettify reconcile specialize homogeneous devoted quadrant checkpoints illustrative
    multiplexer symmetrical mangles disclose contradicting animated localizing alternately opinionated erratum freshness expendable ubiquitous
    endorsed schedulers prioritizes timeline strengthen optimistically reciprocal rumored rescans unidirectional imprudently misdiagnosed palettes
    luminance unforeseen segmented nonlinear survives enumerators preempt rewinding dangers faulting misinterpret cooperation preprocessed broader
    singletons tempting hyphenate draining drained hooking digraphs typographic overrunning deserve unlinks intersecting remainders american distrust
    terminations decoupled revived interdependent monster polynomials nouveau crystal defensively executor stashing tightening plurals addendum
    stalling behaviours mandating interfered twisted epilogue purposefully banners leverages exemplary routinely touchscreen animations provoking
    unvalidated devanagari heights infringe esoteric pseudocode cropping redeclaration mitigates studied instability semblance legibility loosing
    overeager automaton necessitated screams versatile pitfall lifting emptiness completer tripped consonant baselines normalised whatnot batched
    phantom mutability contours choking comprehensible toolbar instrumenting preparer harassment ethnicity viewpoints disability nationality
    sexualized sacrifice fulfills squelched secrecy numerics retention activations flashing stuffing snooping dormant indicative instructing
    manageable renegotiated eavesdropping firstly inspiration uninterruptible uncorrected adhered collides synthesis unsolicited elected remounting
    leveraging workstation dictate generalizes telephone monetary redundantly invited prohibiting enveloping observing assists centrally spoofed
    concluded unreasonable unfamiliar desires principles classifications repairing instant tearing instantiates maximizes excerpts moderation
    saturation mainstream randomize adaptors subgroups conceivably smartly averages predicted responsiveness cautiously fifteen adaptor elementary
    archivers spewing decomposition assembles destructively midpoint normalizer pagination subdivided intrusive concentrate downcased dimming stopgap
    surfaced approximations uncomfortable materialize collate redrawn arranging nickname consolidation squelch synopses backspaces countermeasure
    offensive repaint transitory invoker rescheduled inconsequential websites quickest encourages expertise interrogated launchers tokenizing mistyped
    fulfilling fingers infinities threats perceive convertible ignorance positively congruential tangents intermingled internationalize shortcoming
    unacceptably repeatability descendent misinterpreting pulsing frequencies rephrased disarmed mappable splicing extinct willingness grandchild
    elision vectorized explosion acronyms apropos mutates pathways residual wordings multimedia navigating loophole anomaly anachronistic presumes
    redesigned pickier adopting resilience corpora lurking coincidentally analyser selling apparatus maturity mushroom vampire invalidly irrational
    squaring rigorous fortran agreeing modularization snowflake proofread prevalent alleviate quotients amending embargoed alleged mutation downcast
    tablets touchpad gradients appropriateness cedilla suppliers implementer lawyers punctuations inconvenience internalized embarrassing cropped
    stupidity paranoia chromatic finalising eternal diagonal protector deference junction imaging eyeballs exploration helpfully innocent unsoundness
    reassignment overestimates insures cleverly seamless scanners editions flawlessly stabilization integrations bulletin sanitation redeclared
    defenses workable tristate risking postponing freeware evaluator subscriber repercussions fostering combinator catchall hibernated suchlike
    inhibition subscribing heterogeneous solicit enslaved suboption redacted applicant decorative radically instantiations bootable degrades panicked
    defeats discretionary intersected connector chassis rescheduling unnumbered personalities nondestructive criticism retiring possession journaled
    shutdowns computational circumvented encouraging deactivating provisioning repurposed enqueuing unmarked compressible scramble nominally
    enqueueing abstracting evicted bridging exemptions alteration dominate deselected deploying neighbours balancer columnar dedicate retreat
    parenthetical preface passively unverifiable inventory tradition prevail mocking bisection gotchas frustrated compensating headline decoupling
    bisecting unfolds disambiguating optimizers abruptly aggregates unscaled bordering automata insensitivity typescript interoperating beautiful
    cripple outweigh permutes spanned approximates unfilled themself dependences commutative coprocessor repainted primaries inflating deflating
    tampered kibibytes diverging clockwise circles vanilla wikipedia studying reappear formation scrollable maximized pipelined collaboration condense
    artefacts catalogue suspects provenance discontinue cooperating surrounds unusually augmenting recreates requester typewriter quarantined
    listenable puzzling unoptimized patterned convince calculator reallocates embargo analysed impatient surprisingly retirement younger outmoded
    underlies rechecks checkable batching invariably chopping concealed severed deserves toolkits realizing workhorse strangeness demonstrations
    infelicities focuses crosses isolates admission heavier destruct geographical intersect miscellany reacquire cryptosystem unopened containment
    multitude compounds emailed unpinned repurpose fencepost adaption unzipped consequent christian peculiarity citations disablement analysers
    cadence interoperation hogweed renegotiating problematically corrigendum parsimonious distrusts william susceptibility adopters mystery breakfast
    adjective divisors experimentally trigonometric swallows hirsute discoverability unowned autotest contradicts contracts huffman accidents provokes
    escapable rotations lookalikes citizen separable nautilus openoffice frightening dragonfly templating cofactors stopwatch donation victory
    awareness minified indexer specializations coloured coroutines pickling initialisations synaptic spatial italicize overzealous parametric
    licensees conceal maximizing coveralls typecasting persisting thumbnails voltage batteries blessing oddball generality eliding handbook enclave
    counterproductive colorful detritus impossibility malfunctioning adverse postfixes receptive threatened authoring workspaces ensemble mistaking
    beeping annoyed portuguese antique vertices roaming serialisation roadmap quantifiers lambdas backspacing residue binomial explode unconstrained
    spellchecker tripping ideographic circumvents rescanning dingbats absorbed zealous obsoleting peculiarities polygon speakers touchscreens worried
    overwrote downcase rescale controversy subscribers parenthesize consecutively reexports stabilizes harassing threatening appointed inhibiting
    vocabulary liberty referrals neglect capitalizing standby advertisements policing obscures watchdogs defeating discern backgrounded comparator
    failover excepted designating compacted allocatable strokes evaluations imitating tunnelling sacrificing differentiation reconstructing optimally
    revalidate supersets asymmetry favorable discontinuities shamelessly scaffolding probabilities smoothing probabilistic classless dirtying datasets
    minimalistic disaster eviction gateways analogue politely serially transpose reshape sandboxes headless awaited cascaded customised coincides
    multiplex exempted exemption differentiates masters satellite permuted truncations exposition diminishing dominated declarator rereading
    interpolates encloses ancestral disambiguated interpolations enumerates relinked zipping freshen precedent subscripted rotates enveloped acyclic
    combiner emitter starved favoring displayable upfront supplementing digitally promotions relocating negations innocuous displacement occupying
    committee oneself dialogue readings temperature optimiser previews compromising blanked introductions pinpointing quarantine presumption surname
    initials assurance dislikes judicious drawbacks coupling concluding unfriendly unzipping reconnecting observations subprojects precedences
    predetermined unsubtle circling projected umlauts logarithms circumflex interlaced unsynchronized encouragement outcomes rethink rectify plugging
    counteract anticipatory nuances contrived disarms replied divergence infrequent subtleties conflated commitments browsable participant maximally
    canceling determinism strives provoked friendliness unmasked validly interception pacifies amenable cabinet localise scrubbed robuster confusions
    premaster reproducers defence distrusted stamping withing tautological officer padlock conversations decouples titanium ominous monstrously
    peppermint pneumatic marzipan telekinesis reassure gingerbread carnivorous scarier blinker percents sectioning precondition exactness freestanding
    tickled unintuitive dividend documentations piecewise maximilian suspicion timeless matchings frazier slurped urgencies transitivity naughty
    aesthetic fibonacci luckily openings bespoke reliant imminent importation reinstates epiphany downsampling negligent representatives elaborations
    amplification emailing temptation enlarging unconsumed compositions apologize misread circled appearances observer mercurial contest strides
    outweighs redistributors misinterpretation obscuring narrowly student colorizing reimplementing impending relinking advising casually diminish
    gallium ordinals researching misspelt inefficiencies littered inflation overhauls submitter irritating emissions mechanics rollover cleverer
    pleasant thankfully combinators induction blocker graphemes kerning encompass generalise overlarge generalised developments escalate layering
    sensing outperform unwieldy wondering reinsert ironically miniscule nitpick predefine insisted mutators subfamily hypothesis trampling fantasy
    resurrecting specials unorthodox bubbles taskbar compensates materialized balloon submissions mistype unpleasant authorizer joystick nuisance
    mitigations pursuit gigantic projective purported breakout hearing welcomes locator competitive untainted pitiful diacriticals inhibitor
    transiently enqueues notwithstanding prohibitively tabulator disjunctive brighter seventh subnets aggregating neighbors autonomous pickaxe
    effecting favicon orthographies alphanumerical readded divergent porcelains cleverness renewal canonicalizing nicknames swiftly confine sparingly
    involvement teletype directional amendment rumoured transliterated reestablish stories relinquished undergoes qualities coincidence conveying
    camellia serpent accomplishing downtime palindrome prescribes obfuscation flowing precautions tomorrow smooths prolonged designators cylinder
    offloads quiescent remounts unadorned predate reattached allowances histograms multicore multiuse referential fingerprinting backlight referral
    empties retransmits customise stepped authorizations bulletproof triangles converges erasure residents transit imagination bytecodes approaching
    stashes undamaged indebted epsilon characterize haswell beginner explored educational compounded necessitates multidimensional normative
    nonidentical relocates shortens ergonomics informally slowdowns influencing adaptively interruptions dissimilarity descended sensitively
    dispatches tutorials affirmative transactional recompression enclosure strongest bootloader archival islands perusal disrupting disruptive applets
    reapplied browsed suboptions approximating hoisting summation bouncing quadrants standpoint sensors whistles mailers partners featured durable
    unindented preemptively uninstantiated honours dangerously attacked transcoded damaging veneers possesses transcode intuitively cracking tainting
    reviewer squashes genuine imitation intercepting conscious downloader anomalies exhausts undisturbed intermediates vehicle subparts grokked
    regularities desensitizing banishment nibbles interlacing sequenced banding pushback multiplexor ratings retrievable miserably reclaims
    subscriptions outsource hazardous untrimmed autorepeat spectrum deduction nonresident expedited chocolate confers inadvisable attendant footnote
    unguarded diacritical unwittingly television everyday reseeded finalisation producers mechanically irregularities carelessly unapproved
    backgrounding upgradable artefact stressed complexities upsetting monthly widening unconventional particulars disambiguates catenation convincing
    accommodated narrative simulator quadruple relevancy contractions nullity sneaking incurring regulation judicial infringements statute resellers
    drafter thoughts computable miscalculation magnitudes footprints cacheing japanese slurping honouring launchpad mechanic admonition reminded
    deferral chronologically armoring sieving montgomery broadwell tabulated collided strategic methodology inferring punitive licensors overshoot
    blurred legalese upsampling entanglement theming trackers upright subtractions believing illusion braille partway bailouts banging squatting
    multitouch diacritic pyramid digraph bibliography newsgroups forbidding wordsmith thumbnail trapezoids unpackaged utterly handsets ridiculously
    dissuade wizards insanity nervous amazingly cleanliness checkboxes stubbed residence unavailability blueprint dedication misquoting equivalences
    reinterpret precludes courteous impedance henceforth hysteresis kludges recheck pluralization deficient accommodating speaker barring cheating
    extractions factorizing fortification starters genitive uncached spamming supplants armouring hunting objections recognising branding tiniest
    necessitate cancellable lighting morning realign swallowing fullness satisfiability satisfiable prospective priming entires manifesting
    generalizations overdue textbook coordinating coercing xulrunner licences correctable liveness standardise successes amnesia shallowness
    insecurely amigaos grepped directionality slanting cursive idiomatically aggregator pinpoint goodness syllables consolidating dislike premise
    volunteer assuring interning initiative wrinkles terminally lameness decimated prejudice rainbow duplications straightforwardly unbinds
    predecessors favourite unexplained anonymously glaring alphabetize indirections angular autoconfigure nascent facelift stepwise overstepping
    departure expressible offerings redisplayed uncover polygons rebound comparatively unbiased contradiction silicon foundations shelling relatives
    unaddressed debatable kitchen benches unreserved reexported decodable orientated bureaucracy climbing logouts foolishly leisure nightmare
    vacuuming harmlessly unmentioned stochastic reappears hyperlinked guessable spoofable unconfined qualifies conceptual addends readout hogging
    dirtied verdicts involuntary underwent crossover comprising audible cumulatively unanticipated bridged partner bonding enrolled accelerates
    neutralized reclaimable reclaiming presetting millimeters province monopolize desiring reassigning capitalised overlaid massaging complicating
    compensated redirector linkable deficit administratively catastrophically tabulation cyclically overlaying equipment visualization throttled
    congested purchase inflexible whiteout flashes misguided latitude companies reflective undermine concentrated allowance indiscriminately
    instantaneously tunnelled gradual centralizing parameterless parental structuring watcher conferred percolate rebalance watermarks prescribe
    nearing assisted unloads incentive customisation achievable regional disassembles unpacker loosening inspector rejections proactively smuggling
    undiscovered industry microscopic maximises understate totalling phenomena disproportionately lengthen assisting breadth dollars limiters prefaced
    advocates dumpers changer unbundle peeling overcomes concert untranslatable cookbook obfuscated trigraphs spliced reprocess sidebars
    canonicalisation evolving unsuccessfully unhealthy injects fantastic spontaneously unrecognizable unfreeze birthday conflate profitable
    discriminator encompassing accustomed reactor symbolical temperatures sparseness dismissed bullets notions revokes moderately repaints unrecorded
    outlining interceptor educated transplant obviates middleware encompasses cryptosystems decrypts purposely throwaway insofar unfiltered sparsity
    prescribed subcomponent principals reassembly reassemble generalizing unaccompanied baroque newcomers discriminate topologically grandparent
    clumsily tentatively relieves realization requisites statistically unselected elaborated decomposing inevitable migrates retrofit specificities
    catenate painter cecilia underlays underlay quiesced sparkle unknowns interlace dimensioned unwilling phrased particles subvert affairs
    grandchildren inventions unobscured reshaped intervene conference contend prohibition equalities appreciable engaged rechecking contortions
    corresponded subprograms enjoyed conundrum worthless displace thundering uselessly deadlocked uncatchable subtlety anchoring infrequently poisoned
    punching instructive differentiated comparably familiarity digested equalizes unexpired outsize irreducible reseeds compelling inputting startups
    microcode bootstraps encipherment acknowledging regulate interestingly milestone ideographs normalise esperanto promising motivate finalised
    delicate closeout suffering malfunctions suppressible distorted outlook witchery samsung unaccounted prolong unmasking penalized refusal safeness
    comfortably appropriated atypical misplacements mediocre michael arguable heartbeats compressions crafting renegotiate overestimated provisionally
    steward postcondition billions underspecified workshop erratic ugliness changesets faithful deselecting abundant reorganised soonish
    decommissioned recompressing preposition dirtiness celeron repackaged improbable reformats verboseness mistreat witness generously alabaster
    supplements licensor unencumbered gesture surfacing bilinear quantize embeddable derivations reasoned orthographic masculine sterling chewing
    interacted wishful shoulder benefiting deliverable directors nationals collapsible footnotes declarators nitpicky subtitle customizability
    compositor intersections downscaling verbiage modernization miscount insulate absurdly popularity offsetting screenshot headache quantified
    unletting supercollider concealing flickers playlist reinvent tokenisation blocklist deadlocking harming forfeit withheld tradename catalan
    alerted opensolaris tailing military diverges subsumes diagnoses emblems expanders microphone airplane sparing scrambled remnant rethought
    proposition rendition copyleft resurrected uncomfortably tininess contentions microarchitecture contraction constraining illustrations
    imperceptible interfaced squelching misusing patiently improvised finicky induces decidable comprehend disrupted smoking autodetecting
    initialising notebooks horrendous authorisation stretched intentions timebase vanishes stumble captive unbinding solvers tactics breakable
    supplier considerate typefaces designers smoothness overestimate shallower stressing subtrahend randomisation comparative thunderbird eponymous
    detachment transformer localised exploding eyeballing inclination improvise sniffers corporations enabler codifies castings frivolously observers
    scorecard ballpark aesthetics unfixable sweeping planner stumbling authoritatively slanted algebra starter underscored redeclaring coexistence
    emboldening formals potability canonizing foundries tarnished windings walloon postscripts misclassifying persian justifiable superficially
    minimization politically contrasting landscape prudent philosophical dedications nullify formulae scrambling adjectives demoted inconclusive
    redraws focusable expander abortion assistant pleasing supplant graciously illogical developmental deepest overstrict recalled miscounting
    compatibilities reinterpreting spilling strawberry redaction grammatically cleanse incoherency backlink modernizing misbehaved imitate formalize
    hotkeys reorganise misidentify elaboration advices behavioural explorer reimplements punting materializing crowded pathologically unmaintainable
    minimising spilled shading lagging radical canonicalised coerced panning repainting productions extractors hospital feather fuchsia
    counterclockwise fancier foolproof researchers moderated contractors protective announcing reevaluation remediate glorious parking lightning
    withholding hardest relieved education solidus lexicon marketplace matchable amnesty players indexers covariant handmade inhibitors repacks
    chromaticity undecided lantern cellular autoconfiguration enslave stations martian dominant mouseover harvest passage averaged anonymized
    identifications captions splayed containerized connectors congruent shrinker overcommitting overcommit overcommitted deferrable categorization
    cautions descender reluctant disregarded interconnect unreliably conformity organizing internationally symmetrically curated unacknowledged
    troubleshoot blockers designations prefacing daemonize pinging timescale inbuilt equates acknowledgments affirmatively diversity deduces magnetic
    reconfigures anomalous slotting infrared crediting throttles bandwidths salvageable capacities undeleted permuting cameras governors
    concatenations proleptic querier hairpin upgradeable stripes averaging sustained nutshell occupancy misidentified watchers synchronise
    reactivating tendency rebalancing tabulate kilobyte evening presuming circuits realises engineers unblocking remaking parenthesizing fitfully
    responders confusable insurance conducting enrolling hottest authorise succinct fragility contaminated undertaking evolves compatibly complier
    lengthening boosted inapplicable outliers handcrafted dissect narrows proactive prefetched regaining defeated unsecured advocate reinstalls
    students degenerates windowed assessment relaxations abbreviates ringing alternations jointly tending invaluable rollbacks nominated reattaching
    shallowly journalled possessing transporting biometric digesting authentic certifies sinking accordion unsatisfactory equalize reminds labelling
    challenging manners adaptable unattached distracted memorize squeezed bearings desperately pleasure intimate substructure gallery relabel allotted
    comprehensively sporadically portrait rubbish geographic inducing sortable dictated paginate sparsely reprint continents uncheck expressive
    reminding observes trained eastern timestamped inventing visitors ascertain multilingual cascades elicits shopping emergent derivable
    disagreements flavored newspaper masochistic proceedings cacheable changeovers greyscale quantizing parlance upwardly instigated customizes
    competes proviso roundup interchanging mountable possessor findable papered nonnative reengage correlated disassociate gadgets motherboard
    preemption listened subverting essentials tracers prevails backlogged newspapers converged noncritical commonplace bleeding cultures pathway
    preemptive disfavored multiprocess categorizing administered uncoordinated enciphered viewpoint mattered onboard predominant introspecting
    thrashing peripherals auspices economical quieting phonetic western algorithmically leakages cleansing mislabeling voluminous coordinator
    subsidiary leopard rebranded verifiers reupload alright whitlock pacific requestion cryptanalysis insignificantly traction interoperates flights
    registrars exporters repurposes fedoras canonicalise multiplexors trousers cryptogams plumbers provable defendant construe declaratory doctrines
    merchantable posteriori inequalities rationals dynamical optimality itemized uncertain rescaling cancellations legendre straddling dilemma botches
    penalizing pernicious reluctantly segregating kidding expectancy segregated bijective barfing quiesce greeted admonitions subprogram bullying
    satisfaction conditioning isomorphism edwards settles manifestation contrive warehouse exuberant implicated scraped remedies undertaken lawfully
    regulated immunities reinstatement procurement choosers conveniences calendars switcher functionless superfluid cedillas outsourced communism
    superscripted finnish fabricated unclaimed overcomplicated restyling chalking inconceivable evidenced rejoicing backfilled anarchism griefed
    reissue dysfunctional enumerable copyable misalign spaceship disputes settlement textures chomping senseless disastrous regularized gibberish
    insanely revalidating revamping discouraging tremendous trampolines diffusion broaden rationalize predictor optionals recalculating manuscript
    substantively treaties chorded ellipse relinquishment perpetuity repackage marketing pollutes transported regressing thermal idiotic reintroduces
    andreas dummies gobbles predating eliciting starred weather stylistically localizable reinitialise unquoting deficiency appendices ambitious
    sidesteps trashes transliterate locators unbundling fooling fidelity redacting antivirus equivalency housecleaning smashed enthusiasm
    regularization inclined regrouping rooting plagued ambition stables obscurity shenanigans peephole decently overallocation stomping buildability
    gymnastics transients screaming deceased cognizant chipsets hideous dividers trident clashed judgement farther annoyances multiplexes refining
    impressive serialised toolbox unsafely electricity modernise spaghetti loosened discourages dismiss yanking subjective conjunctions unfolded
    velocity crashers itemize mantissas wastage initialisers cypress challenged pentium invertible countless probings reinstating multiplicands
    outrageous subscripting hamming recurrence concentrating unsecure recurring facilitating declined keypads synthesizes debounce perceptible
    quantized multitasking forgive banning rebinding sprinkle rescind surpasses unstick garnish preforms superfluously footsteps cripples remodeled
    overused planets tenable jumbled recount eradicate excited misspell decomposes transcribed flattener frustrating drawings accelerating showstopper
    mispositioned decompositions reshaping dogfood shooting emphasizing despair valuing stringing foreseen warming operandi reprinting strained
    district regroup contingent participated retitle disagreement utilise alarming misunderstand emphasizes reconnected subfolder cautionary reexport
    subheading phenomenon groupings practise netbook craziness misbehaviours hammers shielded previewer stepper navigator variably squiggly
    purification redistributions misplacement monumental anticipating inoperative linkages precautionary substitutable amazing purportedly blacklists
    realise shelves doubtful misapplied anachronism recompiles unicorn demultiplex rebrand exclusivity quotations untangle miscounts carlson
    visualizer parameterise unthreaded haystacks subtitles unsaved sounding divider shelved analysing searcher updater finalizes wraparounds fountain
    goodies proofed reshuffled attractive chicken fractal tiresome feelings attraction pondered indexable deallocations promotes abolished hindsight
    coincided freshest hindering wristwatch passable overtaken marshaling disguised strikeout entertaining measurably reconsidered nonworking
    unhelpfully predefines courses electric tokenizes tinkering juggling embossed indigestion practises crimson keeling dimensional cooperative
    subjectively holidays modularity twiddle donations immensely sizable insecurity employer trading polymorphism pooling distinctive indention
    engaging fencing antenna empirically greedily anxious unreported painless trapezoid mucking helicopter spellchecking springs railway projector
    notepad medical stuffed floored meridians hybrids compatriots yawning football midyear kingdom umlauted discontent punctuated skipper visualises
    diagrammed tornado subreddit congregate apologizing kindness coalition weapons unilaterally unilateral fostered undermines mutably articulated
    sparkles applause formalization ecosystems assignees mutations negotiates streamable discharging authentications autoconfigured depletion
    subnetwork solicitation resistor crawlers weighed eavesdrop niceness interposed categorizes discounting readouts accountable watchman naively
    stipple storages piggyback followings relieve objectives suffixing docking stretches hybridized renormalized pursued uncorrectable refrains
    entrance fledged recoveries masquerades actuality adversary solicitations unclassified depleted reassembled analogues timescales complimentary
    gigabyte steering autoloader halfwords charming correlating discontinuity longitude transposes retransmissions weekends estimators centers bearers
    hexadecimals arbitration conduit hundredths auditors intrude initialiser constituents audiences exacerbating surrender signified forwarder
    bidirectionally theoretic disassociates shapers downlink recompilations departs diverts predated liveliness inequivalent uninstalls transverses
    unidentified youngest shortage overwhelmingly sacrifices intense surviving testimonials paradigms astounding virtues radices reenter salutations
    obfuscate transliterating repopulating institution reinitializes resigning visualizations visitor promiscuously deepened unexplainable tallied
    cracker reconciling mortals paradox seamonkey viability discriminators gibibytes abridged displaced inversely gibibyte sacrificed mebibyte
    honestly kibibyte anonymize elevating remarkable parenthood catalogues internationalisation disregards passport memorized infinitum personalized
    recompressed commencing salvage redacts cumulated multilevel develops frowned enlistments enlistment specializes denials repackaging mischief
    interned postmortem displayer possessed reorganizing recorder authenticators shuffled reassembling provisioned flashed offender downright
    untestable backtracks breakdown deposited awkwardness mainframes diskette hardens grafted misfortune reintegrated retyping amortize stamped
    intermingling bipartite subheadings correlates unexposed ambassador releasable resending conjugate stereographic lengthened realizes rectifies
    stylized recomputes twentieth incompressible translucency addressee dampened hypotenuse stippling afflict reconstructs resynchronization
    rehabilitated speeded electrical aspires transmitter multivolume chipset nonvolatile repositions attacking supervises capping preallocates
    dissecting malware balloted dismounted transmissions splices complied undergoing reregister reestablished alterable twelfth steadily preallocating
    subregion strengthened recommences uppermost specifiable memories refraining impersonating billboards longhand notionally fortified nonuser
    revolve overviews enquiry accredited concave formalism bibliographic repopulate orphans digression opportunistically elaborates mainland
    visualizing unproblematic consortium stackable groundwork attained momentary sanctioned hereinafter deducing goodbye literate brother onetime
    publishers heavyweight charging crudely copious vincent benjamin physics penultimate reappeared obtrusive factorisation coherence suspiciously
    preprint continuity transcendental comparators terabyte rationalised acclamation pursuance misspecified embryonic contender embellishments
    misreadings mistranslation mentors rebellion addenda expunging castration wordpress unwarned subtask autotests intruded replicates wrecking
    contentious quadruplets titling intelligibly doctored burbles cohabitation subcritical stringy canonises bashing putative supplemented treachery
    moveable modernizes macrology precursors revering untwisted absorption eratosthenes delinting presiding customisations exempting fulfillment
    prioritises dispersed splatting elevation motived advisories quantizer wallpaper assessments impactful reflector whirlpool scratchpad inactivation
    hilarity gobbled ranking passages summarise incoherent paddings collateral regresses correspondent counsel recreation intrepid nonessential
    egregious pessimal intelligible zapping contamination nitpicks blending predictions emerging squared polluted shudder assurances customarily
    rebuildable productive condensation manufacture seahorse straggler transifex destroyer humidity intrusion understandably rightly conflating
    disparate stefano bernhard resorts undiagnosed disproportionate referents attributing centering emoticons metaphors hamburger reinserted trigraph
    mistranslated savannah briefer unsustainable contingency flexibly affinities misreported backtracked elegantly tenacity parallelizing entailed
    arrogant vacuous digitize obliges systematization spelunking duplicator cunning intruding machinations programmability sequester spacial spoilage
    ensembles shimmered happenings manifestations tackles outstrips characterised lopping liberties shimmer obstructive unceremoniously rationalizing
    entangled shimmering dreaded stretching pitches hopelessly solitary diaeresis enthusiastic resurrects triaging liberally warranted nefarious
    undoubtedly subunit headaches nitpicking marshalled fundamentals accumulators natives reinsertion fluctuations tautology formulating coercions
    counterexamples proportions reassess katakana itemization dividends trinity scrapping grabber congruences divisibility perversion trigging
    denominators lifespans plainest gremlin steamroller vectorizing quieten innovatively bulldozer suiting reciprocity hyperspace trigged skylake
    henderson midline clipper forcible denotation itanium spoiled globalise flipflop reminders excavator arithmetically multiplicity extremes blowups
    automatics debauch committable discernible stabilizing discerning contenders enclaves actionable intrinsically backpack unsuspecting trackball
    beloved chrominance hesitant proprietor gigapixel painfully downsampled forgiveness blogging fighting whining homegrown investing thingies
    demonstrably compounding entangle entanglements transcription colorless composites regularise intersects contour graphite recomposes outsmart
    incredible outsiders ascender reshuffling inflates indeterminacy realigned internalize newbies proximity deallocator tortuous salvaging swedish
    unplugging drinking webpages provinces baseless alleviated harmony conceived relinquishes convolution elliptical zooming linearization toleration
    unveiled redistributor warrant executors determinations blunder cribbed knowledgeable bisected intuition imprecision foolish productivity
    harnesses toolbars miscalculate requisition gridded transformable sliders maximization piggybacking tinting chaotic throbber steppers accumulative
    stipples pasteboard recenter issuance assemblies abandoning unaccepted blockage characterized obstacles trickiest mission vaccine illness weirdest
    illogically embarrassment idiosyncrasies interrogating viruses hurriedly voltaire silliness disagreeing revolved stabilise messier hexagon
    predicable immortal amalgamation subsuming extender correspondences humanize reprocessing demoting graphing approving multivalued graduated
    buggered inexperienced strengthening uncorrupted discount antiquated laziness unparented recognizer uncounted reapplying breadcrumbs uncontested
    obnoxious publicize walkers pluralize feminine speculatively absorbing neutrality reactivation culling minifying janitor bearable graduate
    sideways cooking bunches detrimental fallouts previewing overrode aesthetically volunteered unmatching outperforms cookbooks crawling literation
    tetrahedra quibble notorious quibbles procrastinating utilitarian commanded stepchild redisplays imperfections rumination snazzier contemplation
    attractor earmark onscreen fractals holdovers icosahedra wireframe laboriously dodecahedra joysticks mimicked scientist constellation renditions
    browses centralisation renegotiates sanitise numerators salting unseeded exponentiations resorted rejigged enforcements witnesses
    parameterisations scaffold unsalted deselection strengthens coagulate sprinkled parameterisation abetted sanitising evaporated nomenclatures
    extranet singles problematical renegotiations librarian quilted resynchronizes piecing reclassifying termite aggravated tanking coincidental
    traveled contrasted clueless osborne reinvestigate disentangle renounced predefinition fillers parameterizes chagrin nonfunctional undeveloped
    recolor reassert equating firework trappable unstarted shoulders multichannel hopeless fellows ignorant proprietors adornments steffen quashed
    tranche engendered hotspots canvases textured draggable scattering contraindicated cooperatively warping reposting varnish inadequacies reverify
    barbarian uplifted breakthroughs proofreading valuators travelling suicide latched commodity glasses occluded combinatory sizeable augmentation
    potable contracted oversampling demotion beautify turkish referrer unsubscribe printings vladimir unifications detract visibly fiction phishing
    outlive overwhelmed implementers arbiter fictional profilers competitors respectfully junctions smuggle discord unprofessional cyclical concision
    accessory staggered elevator fireworks submits headphone secondaries distraction sketching affixes assures uninstaller overnight encodable
    specializing culmination saturated occupation continent organised insights resubmitting brilliant magnifying oblivious clothes indenter overrule
    leftwards rightwards desperate enraged teacher impress blesses lexicons quantify highlighters busting objectify empirical funeral lonesome
    compliment brainstorming fiddles stipulate nastiness disappointed lexemes remover grouper testability loggers discriminants quandary vectored
    silhouette grimacing rickshaw revolving crossbones paperclips minibus orthodox bathtub wheelchair haircut smiling giraffe eyebrow banknote
    bicycles monocle chipmunk speedboat sailboat unamused handball worship boomerang beaming skateboard evergreen tipping wastebasket fearful gibbous
    confounded pedestrians surfing partying levitating cricket pleading tramway postbox passenger snowboarder thermometer golfing radioactive luggage
    pinched rosette winking swimming transgender snowman kangaroo trolleybus ambulance sunglasses dumpling crescent beverage anatomical curling
    chestnut wrestling carousel oncoming rooster mammoth croissant curving squinting grinning pregnant shamrock automobile badminton scooter smirking
    dancing beating bicycle expressionless cyclone glowing kissing backhand lacrosse gesturing pinching frowning mountain hugging hourglass cupcake
    blueberries microscope superhero avalanche comfort uncased nullifies reinterpreted extendability beautification eligibility refilling equalizer
    breadcrumb synthetically ultralight semibold obliquing engineered pivoting mediates mediate mediated adhering particularities seagate
    preprogrammed aggressiveness preshrink tremendously leftward telnets motions dialing approached airtime circuiting enslavement reselection
    parallelizes widened branden afforded married salutation prefecture awakened misidentifies instants expedite ungracefully reattach freshening
    explodes frustration fashioned dissector concentrators commenced desperation undelete constrict sluggishness perturbation unfairness perturbed
    defragment dividable composes fortunate connectable multisession postfixed lobbying dequeueing supplicant transceiver polarization thirteen
    holiday illuminated daytime choosable illuminate recharged admitted leafless unwillingness perfection reflexively unfrozen misclassification
    sluggish motherboards striped resided ambivalent quietness formations fourteen repetitively exempts supervising deinstall anonymity awarded
    momentarily policed perverse implausibly forensics publics authorised strengths enlightening discoveries glancing beverages flaming confirmations
    killable riddled ameliorates mindset abysmal invites asymptomatic tenuring irrecoverable survivor scavenge subdivisions ergonomically generational
    typescripts reinvented perforation encumbered unstructured downcases moderator noncumulative assessing prettified shorted assemblage delimits
    postpones outlived attestations combiners safeguards spontaneous catcher magnifies catchers educate obviate lexicographical transportation
    discounted overfilling maximums imprint polyhedral symbolization symbolized symbolize speculating pebibyte creatively tebibyte hopping tebibytes
    disordered arbitrate exbibyte collapses exbibytes pebibytes imitates hurting noteworthy conception disjunctions retract disjunction correspondents
    multiverse occlusion vouched endearing explicative insurmountable heritage specialised skeletons excuses proportionally weeding collaborate
    formulated mongoose unfeasible eavesdropped verifiable subdivision spiller exploratory interpretative algebraically entitlements balancers
    reapplies minuses greetings screening machined professionally slimmed massaged inviting unselect porthole deselects manipulatable deinstallation
    normals breathe liberated humongous syndrome bothers accomplishes hindrance spiders affectionately accuracies architecturally superiorly
    interferences underestimate influential subcomponents condenses collaboratively reminiscent microns semitransparent contrasty uncertainties
    reattempted animals baptized greying obfuscations planted stifling afflicted withdraws impeded ceilings obfuscates horrors interconnected
    initiators shoehorned modulation cylinders arbitrated modularized subsidiaries subscribes divested displacing ingredient implementable variability
    remedial whereupon pivoted awakening observability prefetches substructures overran swappable dissolve evicting supposes inasmuch proofing
    aberrant dedicates deducted dedicating borderline residency exacerbated unrequested weakens observably untraced reappearing reacted automotive
    cyclades slaving integrator sufficing disfavor deadlines ascertained trinomial unpredictability nonconforming plausibly collates dreadful
    monotonicity hibernating backarrow nonprofit minuscule simulations impediment perpetually infeasible throwback invalidations swapper deciphered
    assassination episode parented unsurprisingly streamlines lingers sublanguage attributively renderings attributive emerged interrelated branded
    ratified egressing multiprocessing disturbed prevalence manufacturers lengthens sharply obscurely reiterate kinesis indigenous formulate byproduct
    segmenting decrees dongles colloquially mudflap composer organise objected neighborhood relabeling misreports unwisely pacifying distortions
    striping abreast knowingly backchannel ludovic arctangent definitively extrapolated calculus asymptotic asymptotically gaussian sponsors dichotomy
    supplanted conscience hatchet attests awesomeness ostensibly incompleteness offices remixing unpredictably bubbling compositors parameterization
    unofficially mobility aforesaid reexamination implicating divisional meshing stitched pageable unbelievably sectioned modernised permalink legends
    forcedly staring floated sublicenses chartered agreeable brushes paginated enlarges indiscriminate unplayable distract subsurface sheering bombing
    centralizes screwing workstations unpopular inexplicably impossibly pretentious transposition upscaling predictive predictors pedantry ancients
    magnification donating forests lawsuits institutes noncompliance estoppel inducement encyclopedia webcast fictionalization anthology abridgment
    dramatization immunity misnaming reassigns estonian categorically movable ingestion modularize capitalizes delineate reiterating inflicting
    nicolas embarking abutting conformed disorder subverted metaphor headset thunderbolt atrocious mangler lasting hammering ungrammatical meridian
    plausibility hassles squirrel shrinkage perceptual escalated circulated confronted nominative rediscovering unsupportable needles wheeled unstated
    lousily autocompletes stabled decommissioning alleviates enlightenment projecting recoding changeover unshipped persuaded indifferent reversions
    reshuffle swathes repeater backtracing miscoded confliction conservation overhauling mundane switchable shotgun atrophied reorganising stutter
    crippling disposing marshaller serialising finalise misinterprets withdrawal architect intermittently unrepeatable fluctuation duality propagator
    wintered arithmetical theories simplifier injective inductive conquer innovation creature prioritise visualise engagement serials gravities
    conjuncts tibetan ligation elegance residues monotonous schoolbook circularly electronically dissection ejected interposer retriggered equidistant
    contradicted darkest sophistication colourful discharge peripheral accelerometer upsampled transposing perceptually impolitic leisurely upsample
    concentrates indirecting zigzagged excised acceptability governments swizzle localisations interpretor foresight invokable trojans ratcheting
    notifiable vagrant representational bookstore desynchronised commencement exploitation backstop venerable multiplexers unscientific tokenise
    regrettably immature enshrining dissimilar factories dragons subjoined destructed ruthlessly stumbled backlash nestable residuals immutability
    reinventing impersonator worries squeezing destructing experimented instancing killers reroute intermix waterfall objectification grandfathered
    reconsidering retrospect disagreed bulgarian stinking veracity genuinely exabytes enriched improver rechecked exportability esoterica spinnaker
    kestrel comcast wildfire samurai eclipsed schultz russell quickie anthony reptile matthew bigfoot claytons columbia caldera charles schilling
    coexisting misalignments revokers phonies furnishing hashtags contesting bullshits contests wordlists affiliations wrangling trashcan
    accomplishment geometries orientations coincident freedoms cessation obstruct ethical republish disclaiming legibly retailers endorsements pleased
    spinners fleshed misunderstandings boldfaced reorganizations prominence prodding misreading deviated overlooking standardizes primacy creeping
    reimporting repetitious circumvention impetus untitled accommodations impervious evasion obligatory intertwined tersely mindful scrutiny prospect
    unravel appreciation purchased undertake forestall furthest trustworthiness sanitisation unnatural mixtures notational colleague vagaries gremlins
    subversions unevaluated interceptors realignment costing splitters paradoxical pseudos dominators decomposable constancy unfulfilled wordlist
    latrine lifelines logicals persuade definer selectivity synchronizer backdating terminologies avenues deathly contextually reconfirm fifteenth
    chattier bottomless bisects materialised tiebreak straighten capitalise forging salvages unexpectedness singularly eleventh anonymizing
    modernisation leniently curation fourteenth misquoted recency pithier backfilling situational manipulators brandon configurational indescribable
    seventeenth unadvertised stringed paginates bankruptcy impoverished scoreboard deepens protest elucidate operable sidestep colourization commends
    jumpiness gentler sixteenth overcautious daemonized changeless presentational showcasing canonicalizations autocorrecting rehabilitate refocus
    stragglers overoptimistic defensiveness autocorrected completable demultiplexer uncountable downplay nineteenth interactiveness metavariable
    unchained pounding deepening negotiator pathless unimplementable unabsorbed restyle conciseness cheapen depersonalize candies valueless
    stupidities eighteenth misdirected unforced thirteenth backdate breached worthiness rejoins incompatibles uninterested shallows futzing perforce
    devolve blaming polymorphic instate backfill celebrate recounting facsimile disused unstuck manipulator diffuse untraceable ultrafast luciano
    cousins uncontroversial birthing minification funkier cuddled perception overeagerly requesters overstep faculties assertive glimpse coloration
    interpretable favours stomped lineage submitters pretended lookalike errantly chomped sanitizes fearing yourselves vintage predominantly telemetry
    ejecting misreporting teaches volunteering turnaround rehashed teaching unmatch cheated serviceable overfull horizon stupidly pioneered surgical
    optimises buildings zillion imposter prescriptive suboptimally reprepared confluence chronology preform misinformation diligently presences
    durability replicable disjuncts deconstruct collocated exceedingly trigram sorters subsume uncovering analytic obviating materialization
    strategically notifiers flourish dieresis descenders upsilon stretchy arrowhead doppler embedder incantations depreciation escapement founded
    differencing thunder sneaked ubiquity plaguing motivating parsings unmodifiable irrelevancy advancement feedbacks miscalculated valuator imagined
    supporter grateful recalculates reschedules invisibly animate phosphor lockable berkeley chiefly quadruples autofit judiciously degeneracy
    dumpster crawled ameliorated wrongfully haphazard alphabetization environs grokking investigations tricking unsubscribed shareware sandwiched
    breathing polyester santiago tortious salvatore tabulations harmonization tarting exclusives hungarian schematics cooperates desynchronized
    staleness perpendicular prescription corollary reflections perceivable dithered panacea transcribe spectral expended capitalizations
    resynchronized depreciated leveraged assuage endeavor disclosures nonexistence collaborator debating objection approvals approves agencies
    outlives unreliability unwraps acquisitions backlogs traceable delineated sweeter asymmetrical unreferencing externalized emitters reprocessed
    coerces twitter dominating cohesive advancements surveys containerised situated bubbled swizzling landmark jenkins champion microarchitectures
    speedier outliving optionality scraper boosting resigned subdivide normalising expandable penetration freezable settling formality autocompleted
    punctuate disposed previewed granule backbone dissected overfill resubmit recalls timekeeping smartphones reconnects intermediaries calibrate
    snooper clearance shoving unhidden director scalers contiguity delegations reconnection acceptor unpublish inversions ejection bounces intents
    imposition retrigger keystone uncleared gracious temptations simulators insidious instituted reestablishes discriminates undetermined interpretive
    misbehaviour presentations disturbs plotting reconstitute flattens southern complementing circularity procedurally ensuing expressiveness
    accelerations funding baffling fishbowl inventor novices internationalizing interns devious deviating extendible postings conical fetchers
    cartesian samplers scarcely attributable diffused justifying northwest blender compels northern inhabited reckoning eastward westward implausible
    irregularly predicting parenthesised diameter disowned superimposed reexamined trinary descents ascents currencies financial immaterial unhiding
    abbrevs sampler whomever longish intranet minimised infected quartile accusative vengeance excitement recursiveness sublime workbench dialogues
    equalized catchable bothersome intelligence partials exchangeable mainframe supportive industrial idiosyncratic playpen notoriously hovering
    inscrutable struggles exclaim weakened strictures predeclared compartment bitterly foresee inputted passably simplex superordinate superordinates
    newborn rethinking quantification numerate inflected economy mistyping localizes indivisible hypothetically metafile denizens smallish tripwire
    christiansen bijection justifies tossing unworthy whereabouts mystical vestige formalizes ornaments domination minimums unmolested declarable
    strictest accessories precooked excursion ticketing backlinks laborious vegetable premodified dracula lovelace dynamics fingering articulations
    articulation untenable backfills minuend countable contextualizing reservoir disaggregates summarization solicits paradise underwhelming bondage
    outsider talented adjacency blazing bastardised malleable powerless aggression apology disparagement insulting appealing backtracker infamously
    crocodile baguette hamster tractor megaphone bowling skullcap syringe honeybee paperclip pensive goggles pouting elephant videocassette cherries
    jellyfish sparkler steaming softball microbe lobster blossom motorway mosquito peacock mantelpiece peanuts trumpet clinking pushpin popcorn
    takeout volcano parachute flashlight placard eighteen scorpion amphora swimsuit household compass gorilla carpentry dashing camping firefighter
    stadium vomiting pouring melting savoring spouting eggplant falafel coaster vibration fluttering motorcycle hyacinth sparkling astonished
    biohazard mending derelict buffalo headstone headscarf hippopotamus shaking flatbread necktie dishware bouquet paintbrush custard watermelon
    bandage seedling streamer phoenix anguished penguin shortcake doughnut emotion droplet cocktail loudspeaker roasted hedgehog orangutan
    extinguisher cockroach confetti clothing wedding plunger sunrise pineapple synagogue pretzel maracas lollipop sandwich burrito firecracker
    sunflower clapping droplets avocado poultry chopsticks deciduous rhinoceros saluting drooling fishing stethoscope sneezing butterfly supervillain
    kneeling coconut restroom menorah technologist flamingo monorail handbag chequered cigarette nauseated littering princess dolphin cityscape
    fortune alembic graduation raccoon screwdriver adhesive locomotive basketball cucumber mermaid clapper hibiscus telescope exhaling astronaut
    saxophone broccoli tropical briefcase cartwheeling martial volleyball wearing hatching baseball ceremony mountains motorized bellhop shushing
    shrugging toothbrush lipstick tangerine persevering sauropod pancakes tumbler subtotal laughing portmanteau manpower visualizers contractual
    sketched infectious foundational roaring densely constructible avalanching visualizes codebases nameable transmute publishable refunded servitude
    intimidation supremacists fashionable exaggerating expelled slavery attendance indentured violator tackling amortizing transmutation tombstone
    centralising dispatchers remixes conflates unmasks countermeasures posterity subordinates codenamed registrar rhombus fledgling conjunctive
    obliterated telephones utilisation implicates recessive manufactured avatars rescanned impractically confinements emergencies rigidly deposit
    hundredth erasable erasures beehive concentrator minicomputer allotting unmarried township nationwide domestic equaling connectible
    transformational daemonizes firings elapsing reattaches smudged freshened crammed calibrated capacitor timepiece ticking drifting steered herding
    shielding subcategories retriever concurring smeared deducible kilobits disciple habitual affixed ballooning reestablishing distilled circumspect
    drowning unimpeded defragmenter inactivate overarching nonconvertible repartition signalized rerouting decreed cruelly unforgiving cornucopia
    revolves topical masqueraded prolonging criminally transceivers coarser allotment stocked expenditure firewalling enslaves elasticity perturbing
    innovations thenceforth pedagogical spindle telecommunications preempts enslaving bateman diamonds madison wonderland prudently fabrication
    obstructs distorting postfixing refusals forthwith oceanic transiting incentives metering geostationary interplanetary monopolising satellites
    caravan enrollments lockout fraudulently demonstrative unprompted rewrapped ramifications rightness glacially recommitted wrongness chicanery
    vigilantly coworker curiosity farthest sweeper nursery scavenging analytics nonuniform profitability exorbitant demonstrator shredding shredded
    glorified tireless conserving clogged receipts customising certificating rewriters digestion unmoved stationary echelon polarize waypoint exploded
    fibbing depictions favorably embraces ghostly aberrations resemblance gzipping redesigning faintest emphasises internationalised spreads navigated
    nicholas anecdotal unrevoked revoker diligent pseudonymous reconciled mastered whitewashed decaying workplace underpinned insulating hangups
    thousandths escalating incubating transportable trillions downtimes favouring feasibly scholarly refereed busload loosens nontransparent untrained
    respecify imploding tapping screened reassembles inception chatters incessantly proffered neatest divulging wastepaper mechanistic productively
    survivors relegated theorists finites referentially reducers consolidator marketed haywire behooves intuiting horrendously agglomeration
    distractions lightens unselects expending amortizes organizes interweaving advisement inferences decompiling disarray recompresses restraints
    replicas petabytes ridiculing businesses vouches criticality unforgeable humanly clocked quadratically proscribed randomizes anagram
    resynchronizations stifled faculty unobtainable fortuitously privates reregistered assuredly transmitters nonactive helical lowermost disengaged
    changers determiner blemish emmanuel receptions uninterrupted persona utilizations specious interleaves deliveries obliged reattempt jailers
    contending envision envisioned adorned appliances appetite respecifying lieutenant evading admittance disfavoring fictitious decentralized
    personalisation profound treatments notional amateur subcommittee teletypes sectional punished rephrasing arbitrates subconsciously hardcore
    skillfully judging laboratory remedied quicktime lithium illegitimate prescriptions synchronism decipherment enciphering halving moderates
    anticipates graphically adventures veritable multifunction inconveniences prerecorded terminological debited specialist footing digressions
    messiness summand evolutions landlocked enthusiast recirculate retesting semiannually quarterly annually minutely immemorial microcomputer
    ingredients appraisal kilometer uncertainty megawatt diskettes whiteboard underutilized balances underused classmate workman gyration biblical
    propeller marathi scorpius investigates cleanses finalises ubiquitously involuntarily cauterized astonishment divined proscribe implode handers
    malleability nebuchadnezzar gustavo jonathan guillaume metastatic bronson alfredo rickard apologise staples deliberation bibliographical tourism
    flatland sisyphus grotesque rapport guaranty propositions nouvelle reiterates chariots degrading italicization inexactness unitary reiteration
    potentials bernoulli incidence dilogarithm conclusive premiere actualisation incoherences laguerre midpoints hermite implantation christoph
    petabyte exabyte impedes envisage switchboard reincorporate tortoise lacunae switchboards refugees outlandishly colorizes wanderlust popover
    broadway gestures dodging colorist peacefully trackballs maverick tertiary magnifier gnocchi smarted defensible majordomo preclude botching
    napoleon permalinks smartypants subparagraphs rubrics preambles emphasising crushed inventories illustrator cramped captioned rescales repertory
    commingled pathetically toasted halfword depreciate journalling nonsensically blathering insanities staggering undeleting swamped mischievous
    believable inspiring bootloaders shrunken emphatic vociferously innumerable evocative smoothen photographs oscillating modulate perimeter flatness
    trellis sharpening descaling estimations cruncher triangulate existentially snowball stemmed curiosities neglecting obsession undermining
    revolutionary hacksaw unreadably printability technicality interspersion hackles coauthor amalgamate catting scariest outages materially
    responsively pacification disrupts richard bernard ostensible elicited intersperse misreport nagging miscalculates amounted nicenesses tuesday
    musicale concede termini assortment rounder cabined thicker fluidity popovers trophies pretest pertained glimpses approximative despises
    annihilation crossovers refilled ditching disproportional malfunctioned indiscernible straddle inopportune reissued deconvolve predication
    principled interposition hitherto invalided saturating repeatably chilean striking auditor romanisation moronic meridional mismanagement
    transliterations rewrapping unscrewing frustrates eviscerated countenanced premises magellan hammered wandering gunmetal whittling usurping
    obstructing clamshell trappings brethren grooming religiously rosters tremble grievous jousting reintegrate upcased begging uncredited lockouts
    debacle garbling mistrustful reconfigurations unloved rejiggered observational averting unappealing betting rationalises outsmarted connectives
    fanatics repetitiously rejigging hateful modularisation mastering recoded vanishing yelling holdover boilerplates widescreen carelessness calcomp
    bresenham webmaster conglomeration boatload forbade greeter newport literacy thoughtfully slimmer slovene alphabetised autoconfigures hideously
    indigos extraneously twister formalised metered gendered pathogenic parallelisation marshallers canonicalising revamps traumatic quitted
    enclosures trustable inferencing vendetta conflation dynamism oscillations brightest biasing wrappings jakarta pioneer wastefully seminal staffers
    trajectory summarily misaligns itemizing malayalam cataloging conjugates fullwords generalisations infinitesimally fixated budgets eternally
    brighten fixates resolvability handset unsealed tethering multimeters clayton calculators relabels relabelling lincoln repartitioning hampering
    greeters brokered undeservedly rotational oscilloscopes frankly checksummed relaunched preconfigure rumours deployable hibernates tonight baskets
    superstitious winging slackware unstableness favorites modality perplex automatize militant electronics portage hiccups stellar unsynchronised
    coolness contactable virtualised authorisations roundups bachelor wondered misgivings dismissing biometrics tokeniser schmidt forewarning
    cataclysmal prodded bewilderment randomise kircher sacrificial dovetail matthias capsicum backstory triplicate foiling sublibrary secondarily
    imagining joiners costlier parenting skeptical hieroglyphic beautifully prefect himalaya lengthier companions lighten executer shortfall
    obsessiveness recompose subjoining churning rewiring sentience recomposition infrastructures instabilities anisotropic rigging shoveling amalgam
    assignable recategorized suspicions gatekeeper anaemic trickles unconsciously ligated nullified scriptures incentivize stroking punishing
    workability latests curiously macrolanguage medials ligating macrolanguages ligates tenfold extrapolation resurface romanization favourites
    mongolian topographical constructable unfitted abundantly syllabic irrelevance fleshing phantoms illegible myanmar practiced obsessive subjoin
    falloffs recomposing hieroglyph baffled pursuing granularly monotone kludged enlargement graveyard daggers disliked conjunct subtending
    inflexibility whopping nullifier converging kurdish albanian norwegian excruciating bidimensional offspring universality chalmers australia
    ripping persnickety emboldened england denmark rending stroked methodically unraveling instanced painstaking arrowheads internship spillage
    labyrinth personas congratulations sprockets fracturing extraordinary resubmitted opposing proponent anatomy wheelhouse peppercorn puzzled
    imprecisions editorializes dirties relegate tautologically muddling suggestive melodramatic accords resonates reworkings misdescription revises
    afflicting studies proliferation herbert dropper conferring morphed restructurings hobgoblin patchily editorializing punchier amorphous opportune
    overcomplicates prevaricating subheads educating disputable subhead congealed admonishment nuanced philosophers statesmen oversimplification
    cautioning delving woefully confining idiosyncrasy starlight abolish rubicon mourning starfish conscientious stewardship frustrations tabling
    timeliest quondam compensations substantiate suppressant insured mailings evasions bungled adverbial mindlessly plunges centurion interlocks
    prohibitions perverted gleaning intruder pinpointed inadequacy assault doublet beholder doublets exonerated parenthetically obstacle precess
    perturbs dominates rightful reactive diagramming confounding sidetracked diligence redditor universities instructional charitable sleuthing
    piranha henceforward struggled colleges pasquale fumblings excerpted looseness wingdings uncluttered currentness playtime intermodule chamberlain
    poseidon mercury grossman guested peppering paperwork stratus canadian subsumption affords epilogues dominance tunings demeter propagations
    abnormals undigested threader confines elemental privatized privatization extraordinarily consciously frighten unheard praised translational
    mispronunciation despicable goddamn pronounceable contemptible truckload intensities aspiring drifted personalize luddite fanfare rhetorical
    salvaged repurposing hydrating undated favoured dissociates contaminating outgrows trickle listers eyeballed plumbed connectedness obtainable
    unhyphenated overflown recognisable countermanded moniker unquotes mistook screenwriting hydrated unmoving misguidedly misapplication reevaluated
    anonymization straightened unpleasantness procrastination procrastinated degradations vintages learners eternity borrowers externalizes
    justifications fattening heaviest misfired neighbouring weaning transplanted invents platter autodetects alleviating robbing materializes
    questioning embodies prettily uninitiated dissects stagnating incorrectness unleashing smudging majorly enlisted haphazardly dissociate handier
    eradicated competed habitually reattachment containerization commonalities cuisine unknowingly authorizers modularizing wrecked zeppelin spotless
    disgusting arequipa patronizing multipoint apologetic downing antiquity dovecot cognitive scribble questionably spectacularly cranking
    incarnations vacation assistive noninfringement missiles revenge marshaled invokers eradication pickers eclipse smasher discrimination boucher
    christopher incrementation editorials walbridge extortion guardian programmes commanding codeword unsympathetic transverse formulations
    transversal retested photometric nations inexplicable reasserted surpassing brigade realising seasoned shameless carryover unsearchable compacting
    scrambles surreptitious indirected expansing strenuously protracted statues sceptre shipper openers estimable brickbats obsolesced misfire
    chattiness regrouped copiers colorants crayons colorant colorimetric bursting copylefted deprive insensate balking bitching planners rebalanced
    trainer unleash downsizes negativity smashes totaled facilitator disorderly securing cheerfully october addable cohabit contactless confiscate
    janitorial unlatched burying extinguishing longtime unbelievable engraved reactivates phenomenal sounded cacophony mishmash unlatch atlantis
    impairments intervened actuated doodads autorepeating extinguished depressed extinguish latching unflagging unlatches impaired latches benefited
    unalterable occluding lightest animating indivisibility inquires clogging squishing compressibility shifter underscoring coprocessors actuals
    quietens microcontroller strayed amplifications spidering memorizing lightening transplanting humanized uncreated foregrounded marquee
    alphabetizing deserving couples diversified subinterval discontinuation surgery snarfing expounded referrers wrongful expounding unavoidably
    sucking palindromes ditched misconstrued extenders textbooks pheasants payments intuitions madding vincenzo junkies blithely biscuit lozenge
    existential weierstrass omicron someplace cartoons reversibility amusing quantizers overtakes blockiness buildup conserves trifling interlock
    smoothed devising multispectral interspersing sloppier subdividing niceties eccentric revitalized starlet interdependency restorations engages
    timelines rewards officials memorandum officers substantiated contravene emeriti releaser governance stewards nominations emeritus nomination
    impasse meetings nominating collaborators unglamorous nominee nominate friction opposes opposition vigilant frustrate bookmarking summits
    overwhelm pronouns succumb microprocessor hypermedia advocating subtasks millionth consumable purporting broadest detachable escapee transpile
    transpiling showcases transformers admitting attentive reducer relinquishing ceasing prototypically serializations patchable subfolders leniency
    january forceful severing transpiler specificity fulfils coercible attenuated unrewarding diminished transpiled bundler causality reappearance
    oranges coercive disposable encipher extractable readies recordable percentile ecmascript graduating parasitically decorating initiatives
    primordials primordial deceiving panelists webinar tweeting constituencies reposted vibrant openness respectable topping ambassadors assignee
    objector objecting releasers reproductions promotable vicinity happiness maturation showcased appreciates signification amplified spotlight
    alienate tacitly sincere insightful attending dismissive unconstructive ridiculed disrespectful unanswered unappreciated assessed evangelized
    enterprises newsletters homonym shepherd refloating coinciding expedient reentered oddness traceless untransferable notarization corking
    allegories tentativeness leaning prepositions shuffles timothy francois continual addington commutativity refloat centralise tempering publicising
    chlorine charter remediation profanity absolutes slashed brittleness markdowns robertson alejandro colloquialism homogenize dissolution
    descriptiveness explainer navigability externalize psychic takeaway monsanto exerting deleter evangelism fantastically possessives bluebird
    unrepresented sanitised scatological misapplies misestimation makeover ternaries reentry timeservers externalizing reposts youtube stapler
    notarize facades mistypes expressively estrada enforcer amplify untypical conjugation mislabeled hoisted arborist repetitiveness journey shouting
    retainer relativeness crankshaft reflexivity thwarts krishna hedging electron ballooned illuminance unconfirmed isochronous inclinometer subwoofer
    transcoder colorimetry retuning spectre compatibles monopolizing evictions baseboards dismantle rescuer reclamation beacons arrivals deducting
    unshrinkable embryos headsets copilot picasso fujitsu accountings overclock cabling overestimation publications aldebaran encapsulations canaries
    harvested modularise defragging depopulation oscilloscope rearming rerouted purgatories catchup blasting firmwares capacitive reservations
    reprogramming playstation microchip unmovable bounced kirkwood invariance defragmenting megabits imbalanced downshift headphones reinforce dwarves
    taggers minstrel qualcomm unbalance digitalizers imbalance seville trackpad reevaluate jacuzzi enlightenments followers goldfish arizona
    receptacles reneging orinoco trunking disassociation retraining superspeed motorola puncturing doorbell pistachio amplifiers untagging
    accelerometers reinserting riptide parcels magnetometer debtors everest glitching fragmenting gyroscope aperture reprogram fabrics firewire
    regulatory magnetometers toshiba throttler busyness mounter preempting ineligible purgatory sardine arcturus imbalances unleashed excitation
    wreckage interrupter cooling atlantic amplifier bifurcation pavilion trunked potentiometer survivable smartphone vectoring charger
    interruptibility doorbells laundrette amplitude crackled marvell voltages thawing overdrive updatable unpinning polarities pandora aggregations
    interconnects panther giveback reinitialising grafting regulator misjudgment interlink pegasus downscale recurrent brownstone snooped carriers
    aardvark dispersion vivaldi oscillator quiescence creditable resistors nintendo scarlett dissolved unpowered dissolving neglects mediator
    gyroscopes equilibrium quirked transcoders untimely supervisory interrupters preallocations subspaces defragged wildcat deplete handover
    randomizing digitizers depopulate deassigning redelivery unmountable shattered parametrization backlogging judgments degenerating capacitance
    margining clocking subframe congest regulators renewals beaconing chemical debouncing unalive reselects southbridge shrinkable monochromatic
    amicably courier webster daniels raggedy contextless allusion outrageously inordinate spencer holdout intuitiveness disjunct disease offbeat
    misdiagnoses proceeded annoyingly howlers trillion impinge phillip bravery hearted shouted alerting acceptably disbelieving natasha financed
    downhill decadent gatherer unamended parallelised contorted tidiness infelicity possessively grumble scorecards grumbled recombining dispute
    noncommercial rescinded fundings wherewithal uncombined compelled instrumentalities reputations recombine allegation employers credentialing
    textile panoply slowish innings ferocious predictability evaluable pickles dissenting daemonic fidgeting reflexive brownian witnessed capsule
    harmonizing positionally sleepless regularizing tripled handheld gimmick tarring soonest pretested injections horridly afternoon bulkiness
    succumbed constituted disappointing slotted dreadfully disappointment insistence beneficiary gestalt committal hemisphere reconvert irritation
    ironing pronouncement reinitializations soundex proselytizers unchallenged misconception astronomically anxiously retracts hotshot absoluteness
    creativity herring insecurities honorary outlawed anachronisms obsoleteness rationalized degeneration liberalized draconic disobey quickening
    multiphase aggregators percolator terrain classroom nurseries substitutability uncalled rotator unchaining squeezer etcetera switchers unsanitary
    dequeues intermixes irreconcilable antigravity unscathed quickened unresponsiveness regularity quadrupled demotions sleepers mislabelled totality
    reimports sharper overusing instrumental prohibitive autorepeats oscillated unsurprising surefire specialities introducer specialty unrepeated
    crooked nuisances extrapolating checkerboard quadrilateral favourable linearity imperfection solidness brushed realigning graphed realigns
    intricate untransformed coarsely carnage concoction reshuffles resurfaced stitching conjoint downscaled degenerated turnarounds uncovers
    translucent rectilinear predicts warlord outlandish rearguard habitation moribund telegraph defends discontinues observance districts
    mistranslates geolocation urgently uninhabited finessed parliament connoisseurs millennium historians colonies minimalist intercontinental
    observances celebrating publicized rejoining simultaneity institutionalized seasonal providence shoppers legislation contemporaneous incapacitated
    elucidating weekend abandonment accessibly reinstituting antarctic midsummer smearing extrema snapping outweighed australasia vanguard disparaging
    checklists shallowest surveying bigrams neutralised amusingly attract pluralisation largeness internationalising handiwork invariantly genealogy
    misidentification methodologies spreadsheets stanford ringtones armoured matroska powerpoint cassette playlists audiovisual unclipped markets
    interline stippled occludes pragmatics coincidently demultiplexing engravings demultiplexes superimposing disinterest protractor trigonometry
    indivisibly occlude hadrons stagnant protectors unlicensed invigorating spoolers speculate bombproof admirable manifestly automat ginning
    clearness prompter municipality bastard metropolitan departments accentuation newsletter amharic republic spellchecked cantons counties
    peripheries economic netters barracuda spartan butchered reformation gregorian klingon williams pseudonyms resubmission resubmissions
    circumlocutions tyrannical helpless architects subjection regimes trapezoidal highpoint colorblind reassignments sundries consistence verbally
    revolution codding drawers unprinted phrasings readjust revalidated grammaticalize pluralized startle newfound snipped wordless circumscribe
    solicited legendary overscan leasing feasibility progressed televisions excellence unadjusted dispenses tessellation misshapen magnify awfully
    antecedent brewing innovative programme poisonous amplifying quartiles minimisation scrubber synergy insufficiency congress decommission
    randomised synthesised truthiness uncapped interconnections lenience forwarders decimetres rereads overreaching inoperable slumber intrudes
    unchecking vignettes jostled december tenaciously collated troubled logbook spammed elusive purifier slabbed sideline replanning purifiers weakest
    ministrations incompetence digestible amazement deceptively bragging eyebrows vitality delighted girlfriend disorganized stunned boutiques
    struggling navigable forsake dazzling magazine impressed centerpiece addicted compendium hunspell sensitiveness apprentice morphological wonders
    romanian balloons autosave uninstal darkening overtype thesaurus undoable drinkable drinkables likeliness romanized obscene employee regains
    brightly pronunciation memorizes snatched demerit overprint recalling haskell overviewing exclusiveness insuring predilection backspaced hollowed
    hercules bumpers commander unplaced drilling viewports innocently victims resting longlist shortlist interruptive durante directx bananas
    concealable tolerances unnoticeable navigates disorganised mistreats insider clutters bigness clouding hollywood vandyke satirical soundalike
    shortness specialties diagonally promoter prowler cryptology slovenian trustees trampolined equalizing struggle females adopter compromises
    uncontrollable concurrence steroids outwards internode acrobatics handwork wrinkle circulate bookmarked formulates cadaver restrain pestered
    filigree pythons darkish lurkers deductible donates bookkeeper rattling deteriorates northeast foregrounds southeast superimpose furious executive
    previewers darkened tabloid chocolatey criticized monastery quadrillion limerick subtopics crunching speciality tallest closured emoticon
    concealment modelling availed unconcealed bioinformatics pipette embrace retroactive synchronises foldable ofttimes richest homework teachers
    unsimplified unorganized sawfish misplacing maximised reselecting closable multiplicand pacifist squirrels canberra redisplaying measles president
    financially households stimulated cholera trainings infections maternity schooling epidemic schools farmers certifiably upcases jugglery juncture
    proverb explicitness restatement normalizers delightful fiddled cloners demandingly acquiescence mutator distributive octagon falsity
    circumscribed interdependence unedited loftier stricture squeaky relocked chevron prettiness jiggery unknowable compartments bipolar clerical
    fatalistic competitor synchronicity irritated stipulation ornamenting stubborn violent metasyntactic circulates mantras backdoor aftermath
    inheritances tickles inspires shunned exaggerated satisfactorily hearsay treatable descriptively variances intelligibility indecent linguistically
    authoritativeness pidgins nostalgic miniature conventionalized quantifying flyweight rhubarb advisedly headword legality irremediably inflecting
    isomorphic inflection buzzwords metaphoric plurality organizationally sedation morphology declension potatoes hairiest isomorphically inanimate
    tourist tourists inflectional inflect stilted prettiest consternation linguistics stratification phrasebook pedagogy buzzword paraphrase
    inflections inertia unconsciousness phrasebooks gruesome immortals breakup suitors travellers outgrowth purified gobbling inconveniently
    juxtaposing concoct rationalise bewildering squawks canonize minimises stylishly uninvited convolutions postmaster priceless grinding articulate
    deflates brutally foldings backfire squeezes latitudes waypoints geographically antipodal spherical northward southward kilometers projections
    cylindrical aspherical longitudes grinned congruence trailed exponentiating multifactorial operant singularities minding vectorial mathematicians
    cotangent outgrow pursuits wardrobe convergent pedants bending piercing scratching tackled deceptive enormity thumbing fingernails divines
    combinatorics rightward aldehydes disambiguations statehood imposters ketones bivalent fraught kittens schemed dispense uncontrollably imputing
    endeavour stickiness fumbling giveaway jarring malformation cybernetic plainer bargaining uneditable distressed securable enquire impracticable
    unsightly storable greediness departures specialness transliterates morally untoward formalized bystanders unidentifiable unharmed familiarize
    liftoff lecturing forewarned rekindling motives confidently familiarizing dilithium crystals totalled unplanned retranslate flowers interstitial
    forgetful enlightened croaking decisive species empowered impudence confession noisier byzantine delimitation horrific scatters reportable
    unchangeable subtext hermitage vivified tantamount medians moaning servant blueprints misconfigure expensively redrafted fascinating nibbling
    improvize beautifies strenuous ascribed ascribing continental repertoires plowing nonconsecutive custodial untying vacated determinate archaeology
    sanitises unremarkable extensor underlings pointedly negator doubtless unpaged overfilled hectored acquainted meditate therefrom furnishes
    childless apologizes scrutinize assimilation modding colloquial assimilate incipient mercenaries barbarous tyranny cobbled cruelty offenses
    desolation perfidy civilized paralleled grudgingly ludicrously accessorized reconverting computerese slightest wordpad crumbles titular dimwitted
    overpass underpass teaspoon vinegar tablespoons saucepan tomatoes servings teaspoons tablespoon jasmine balsamic garbanzos stirring garbanzo
    reconstructable submerge luminosity strived desaturated subdued prelims backslashing transcripts custodian chaperone plumber terraform orchestras
    vernacular pairings scoreboards spanners censoring dependently adverbs unfolding contrapositive dismount archetypes imperatives glissando
    percussion tremolos typesetter famously weibull poisson scoreline sandpaper semitone convolve marimba hilbert exciter turnoff tempest vibrato
    pinkish centroid tambourine deinterleave closers lowlight factorised stereotypes borrowings handlebars spitfire cheetah trawling functors interpol
    somethings preformed telepathically commando reseated dinosaurs blinded possibles endeavors autodiscovery keepers encodability insides
    indeterministic skimmer transpiles postlude collocating alphabetized sketchy prejudiced mustard impossibilities bargain cheapening jamming
    attitude underhanded idealists anarchists realists bastards debated meddles swigging trumping fretting contaminate understandability anyplace
    dictating idiosyncratically foremost offenders parallelise scrapes conflictual digester suggester crazily optimising freaking secures prettifies
    burritos stylize normalises encircle encircled sloppily rewindable processable disentangled retrain hiragana forgiven confidences loanwords
    refutes geometrically minting technicals restful introspects republishing searchers unmanageable awakener mouthful stipulating exemplified
    richness proponents stimulating ascribe underperform sciences invitation fluency handwrite politics travelled splatter landslide trombone treasure
    immense sprawling firebrick seashell moccasin chartreuse cornflower honeydew blanched thistle chiffon aquamarine turquoise lavender rebecca
    goldenrod cyphers cryptographer reflectivity adjacently absorbs arsenal inadmissible blaster beleaguered rampage soldiers unreduced miniaturized
    extremal parallelising proportionately finesse bunched carryout unsaturated circuitry excesses dwarfed broadened partitioner attested quickfire
    expansive unoccupied pragmatic saturate abstractly declaratively lightness expedience delicately learnings empower ascription chortled burbled
    galumphing reloadable augmentations tombstones memorable interiors enormously narrated darling immediacy amortized burdens vanishingly
    recognitions isomorphisms dijkstra undirected vacancies vacancy crosschecks cliques intimidate entitlement hobbies moderating arguing sleeves
    strangers activism imminently lovable lending nebulous smattering earnest fallibility broadening disqualified underestimated solidified shimmed
    columned spooled collaborating crossbeam placebo oversights efficiencies subindex credible calamine handshaker scrutinized withstood amicable
    cursory gregarious realities rehashes screenplay incriminated remarking unsatisfying qualifications incomparable enriching fermium calamity
    transmuting transmutations equated utilises mentored resubscribe budgeting automatons tomfoolery paywall nybbles extrapolates honeycomb shaving
    sanitary autoformat mashing renowned oftentimes skimmed misconduct braking seeming foretold effortless transmuted soundly disclosing androids
    weirder
""".split()
